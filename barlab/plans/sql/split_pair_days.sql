-- Every pair's positions on every feature row, with averages that start afresh in each split.
WITH signals AS (
  SELECT *, count(*) OVER long = long_w AND avg(close_price) OVER short - avg(close_price) OVER long
                                            > 1e-12 * avg(close_price) OVER long AS up
  FROM feature_pairs
  WINDOW run AS (PARTITION BY symbol, split, short_w, long_w ORDER BY trade_date),
         short AS (run ROWS short_w - 1 PRECEDING),
         long AS (run ROWS long_w - 1 PRECEDING)
)
SELECT *, lag(up::INT, 1, 0) OVER part AS held,
       lag((up AND rsi < 75 - 1e-9)::INT, 1, 0) OVER part AS gated_held
FROM signals
WINDOW part AS (PARTITION BY symbol, split, short_w, long_w ORDER BY trade_date)
