WITH figures AS (
  SELECT symbol, strategy, count(*) AS n_days, pow(product(1 + ret), 252 / count(*)) - 1 AS yearly,
         stddev_samp(ret) * sqrt(252) AS volatility
  FROM strategy_returns
  GROUP BY ALL
)
SELECT symbol, strategy, n_days, round(yearly, 4) AS ann_return,
       round(volatility, 4) AS ann_volatility,
       round(yearly / nullif(volatility, 0), 4) AS sharpe
FROM figures
