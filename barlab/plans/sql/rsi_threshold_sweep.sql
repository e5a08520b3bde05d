WITH earned AS (
  SELECT *, CASE WHEN prior_rsi < rsi_limit - 1e-9 THEN held * ret ELSE 0 END AS r
  FROM (SELECT *, unnest([60, 65, 70, 75, 80, 85, 90]) AS rsi_limit FROM pair_days)
  WHERE short_w < long_w
), scores AS (
  SELECT symbol, rsi_limit, short_w, long_w,
         round((pow(product(1 + r), 252 / count(*)) - 1) / (stddev_samp(r) * sqrt(252)), 4)
           AS sharpe
  FROM earned
  GROUP BY ALL
  HAVING bool_or(r != 0)
)
SELECT symbol, rsi_limit, count(*) OVER (PARTITION BY symbol, rsi_limit) AS n_scored,
       short_w, long_w, sharpe
FROM scores
QUALIFY row_number() OVER (PARTITION BY symbol, rsi_limit ORDER BY sharpe DESC, long_w, short_w) = 1
