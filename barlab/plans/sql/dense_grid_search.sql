SELECT symbol, count(*) OVER own AS n_scored, short_w, long_w, sharpe,
       max(sharpe) FILTER (short_w % 5 = 0 AND long_w % 10 = 0) OVER own AS coarse_sharpe
FROM dense_scores
WINDOW own AS (PARTITION BY symbol)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY sharpe DESC, long_w, short_w) = 1
