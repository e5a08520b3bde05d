WITH tied AS (
  SELECT symbol, short_w, long_w, sharpe
  FROM grid_search_train
  WINDOW own AS (PARTITION BY symbol)
  QUALIFY sharpe >= max(sharpe) OVER own - 1e-9
       OR (count(sharpe) OVER own = 0 AND short_w = 20 AND long_w = 60)
)
SELECT * FROM tied QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY short_w, long_w) = 1
