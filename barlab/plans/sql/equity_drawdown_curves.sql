WITH grown AS (
  SELECT *, product(1 + ret) OVER (PARTITION BY symbol, strategy ORDER BY trade_date) AS equity
  FROM strategy_returns
)
SELECT *, equity / greatest(1, max(equity) OVER so_far) - 1 AS drawdown
FROM grown
WINDOW so_far AS (PARTITION BY symbol, strategy ORDER BY trade_date)
