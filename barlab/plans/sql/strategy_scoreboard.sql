SELECT coalesce(market, 'unknown') AS market, own.strategy, count(*) AS n_symbols,
       avg(own.ann_return) AS mean_return, avg(own.ann_volatility) AS mean_volatility,
       avg(own.sharpe) AS mean_sharpe,
       count(*) FILTER (own.sharpe > held.sharpe) AS n_beat_benchmark,
       count(*) FILTER (own.sharpe > usual.sharpe) AS n_beat_default,
       count(*) FILTER (own.ann_volatility < held.ann_volatility) AS n_calmer
FROM performance_table own
JOIN performance_table held USING (symbol)
JOIN performance_table usual USING (symbol)
LEFT JOIN instruments USING (symbol)
WHERE held.strategy = 'benchmark' AND usual.strategy = 'default'
GROUP BY 1, 2
