WITH counted AS (SELECT symbol, count(*) AS n FROM local_study_bars GROUP BY symbol)
SELECT symbol, strategy,
       CASE WHEN files.status != 'ok' THEN files.status
            WHEN n IS NULL THEN 'no_data'
            WHEN results.symbol IS NULL THEN 'no_score'
            ELSE 'ok' END AS status,
       coalesce(n, 0) AS n_bars, short_w, long_w, ann_return, ann_volatility, sharpe
FROM (SELECT symbol, unnest(['default', 'optimized', 'optimized_rsi', 'benchmark']) AS strategy
      FROM instruments)
JOIN validate_price_files files USING (symbol)
LEFT JOIN counted USING (symbol)
LEFT JOIN local_comparison results USING (symbol, strategy)
