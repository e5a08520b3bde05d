WITH marked AS (
  SELECT *, min(trade_date) FILTER (drawdown >= -1e-9)
              OVER (PARTITION BY symbol, strategy ORDER BY trade_date DESC) AS recovery_date
  FROM equity_drawdown_curves
), below AS (
  SELECT *, min(drawdown) OVER (PARTITION BY symbol, strategy, recovery_date) AS depth
  FROM marked
  WHERE drawdown < -1e-9
)
SELECT symbol, strategy, min(trade_date) AS start_date,
       min(trade_date) FILTER (drawdown <= depth + 1e-9) AS trough_date,
       recovery_date, count(*) AS n_days, depth
FROM below
GROUP BY symbol, strategy, recovery_date, depth
