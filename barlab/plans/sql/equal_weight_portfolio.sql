WITH grown AS (
  SELECT strategy, trade_date, count(*) AS n_symbols, avg(r.ret) AS ret,
         product(1 + avg(r.ret)) OVER (PARTITION BY strategy ORDER BY trade_date) AS equity
  FROM strategy_returns r
  GROUP BY strategy, trade_date
)
SELECT *, equity / greatest(1, max(equity) OVER so_far) - 1 AS drawdown
FROM grown
WINDOW so_far AS (PARTITION BY strategy ORDER BY trade_date)
