WITH years AS (
  SELECT symbol, strategy, year(trade_date)::INT AS trade_year, count(*) AS n_days,
         product(1 + ret) - 1 AS year_return, stddev_samp(ret) * sqrt(252) AS ann_volatility
  FROM strategy_returns
  GROUP BY ALL
)
SELECT own.*, own.year_return - held.year_return AS excess_return
FROM years own JOIN years held USING (symbol, trade_year)
WHERE held.strategy = 'benchmark'
