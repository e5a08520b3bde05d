SELECT symbol, short_w, long_w, short_w < long_w AS valid,
       CASE WHEN short_w < long_w AND bool_or(r != 0)
            THEN round((pow(product(1 + r), 252 / count(*)) - 1) / (stddev_samp(r) * sqrt(252)), 4)
       END AS sharpe
FROM (SELECT *, gated_held * ret AS r FROM pair_days)
GROUP BY symbol, short_w, long_w
