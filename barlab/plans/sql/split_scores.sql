SELECT symbol, split, short_w, long_w,
       CASE WHEN stddev_samp(held * ret) = 0 THEN 0
            ELSE avg(held * ret) / stddev_samp(held * ret) * sqrt(252) END AS sharpe
FROM split_pair_days
WHERE short_w < long_w
GROUP BY ALL
