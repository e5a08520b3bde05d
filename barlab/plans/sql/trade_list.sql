-- where window_pairs is default_pair
WITH numbered AS (
  SELECT *, count(*) FILTER (signal > held) OVER (PARTITION BY symbol ORDER BY trade_date) AS trade
  FROM pair_days
  WHERE signal = 1 OR held = 1
)
SELECT symbol, min(trade_date) AS entry_date, max(trade_date) FILTER (signal = 0) AS exit_date,
       count(*) - 1 AS n_days,
       arg_max(close_price, trade_date) / arg_min(close_price, trade_date) - 1 AS trade_return
FROM numbered
GROUP BY symbol, trade
