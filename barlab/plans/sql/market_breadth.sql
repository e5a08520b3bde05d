WITH compared AS (
  SELECT coalesce(market, 'unknown') AS market, trade_date,
         close_price - avg(close_price) OVER last_60 > 1e-12 * avg(close_price) OVER last_60 AS is_up
  FROM study_bars LEFT JOIN instruments USING (symbol)
  WINDOW last_60 AS (PARTITION BY symbol ORDER BY trade_date ROWS 59 PRECEDING)
  QUALIFY count(*) OVER last_60 = 60
)
SELECT market, trade_date, count(*) AS n_symbols, count(*) FILTER (is_up) AS n_up
FROM compared
GROUP BY market, trade_date
