SELECT symbol, count(*) AS n_bars, product(1 + ret) - 1 AS total_return,
       pow(product(1 + ret), 252 / count(*)) - 1 AS ann_return,
       stddev_samp(ret) * sqrt(252) AS ann_volatility,
       ann_return / nullif(ann_volatility, 0) AS sharpe
FROM trading_days
GROUP BY symbol
