SELECT loaded_at::DATE AS load_date, coalesce(market, 'unknown') AS market, count(*) AS n_rows,
       count(*) FILTER (loaded_at::DATE - trade_date > 1) AS n_late,
       count(*) - count(*) FILTER (
         symbol IS NOT NULL AND trade_date IS NOT NULL AND volume IS NOT NULL
         AND isfinite(open_price) AND isfinite(high_price)
         AND isfinite(low_price) AND isfinite(close_price)
       ) AS n_incomplete
FROM (SELECT DISTINCT ON (bar_id) * FROM daily_bars) LEFT JOIN instruments USING (symbol)
GROUP BY 1, 2
