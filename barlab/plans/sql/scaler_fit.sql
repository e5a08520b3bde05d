WITH stacked AS (
  SELECT symbol, unnest(['ret', 'rsi', 'macd', 'volatility']) AS feature,
         unnest([ret, rsi, macd, volatility]) AS value
  FROM split_features
  WHERE split = 'train'
)
SELECT symbol, feature, avg(value) AS mean,
       CASE WHEN stddev_pop(value) < 1e-10 THEN 1 ELSE stddev_pop(value) END AS scale
FROM stacked
GROUP BY symbol, feature
