-- Every valid pair's positions on every feature row of every release, up to the release's end.
WITH releases(release_no, cut_date, start_date, rsi_limit, end_date) AS (
  VALUES (1, DATE '2023-01-01', DATE '2020-01-01', 75, DATE '2024-01-01'),
         (2, DATE '2024-01-01', DATE '2020-01-01', 60, DATE '2025-01-01'),
         (3, DATE '2025-01-01', DATE '2022-01-01', 70, DATE 'infinity')
), features AS (
  SELECT DATE '2020-01-01' AS start_date, * FROM indicator_features
  UNION ALL
  SELECT DATE '2022-01-01', * FROM features_since_2022
), own_rows AS (
  SELECT * EXCLUDE (macd, volatility, end_date),
         row_number() OVER (own ORDER BY trade_date)
           <= floor(0.8 * count(*) FILTER (trade_date < cut_date) OVER own) AS trains
  FROM releases JOIN features USING (start_date)
  WHERE trade_date < end_date
  WINDOW own AS (PARTITION BY release_no, symbol)
), signals AS (
  SELECT *, count(*) OVER long = long_w AND avg(close_price) OVER short - avg(close_price) OVER long
                                            > 1e-12 * avg(close_price) OVER long AS up
  FROM own_rows JOIN window_pairs ON short_w < long_w
  WINDOW run AS (PARTITION BY release_no, symbol, short_w, long_w ORDER BY trade_date),
         short AS (run ROWS short_w - 1 PRECEDING),
         long AS (run ROWS long_w - 1 PRECEDING)
)
SELECT *, lag(up::INT, 1, 0) OVER run AS held,
       lag((up AND rsi < rsi_limit - 1e-9)::INT, 1, 0) OVER run AS gated_held
FROM signals
WINDOW run AS (PARTITION BY release_no, symbol, short_w, long_w ORDER BY trade_date)
