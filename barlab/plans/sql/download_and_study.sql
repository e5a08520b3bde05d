-- where study_bars is vendor_bars
WITH sharpes AS (
  SELECT symbol,
         max(sharpe) FILTER (strategy = 'default') AS default_sharpe,
         max(sharpe) FILTER (strategy = 'optimized') AS optimized_sharpe,
         max(sharpe) FILTER (strategy = 'optimized_rsi') AS optimized_rsi_sharpe,
         max(sharpe) FILTER (strategy = 'benchmark') AS benchmark_sharpe
  FROM performance_table
  GROUP BY symbol
)
SELECT symbol, coalesce(status, 'no_data') AS status, coalesce(n_bars, 0) AS n_bars,
       short_w, long_w, sharpes.* EXCLUDE (symbol)
FROM (SELECT DISTINCT symbol FROM requested_tickers)
LEFT JOIN (SELECT symbol, count(*) AS n_bars FROM study_bars GROUP BY symbol) USING (symbol)
LEFT JOIN best_pair_in_sample USING (symbol)
LEFT JOIN sharpes USING (symbol)
