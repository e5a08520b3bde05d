WITH best AS (
  SELECT *, count(sharpe) OVER (PARTITION BY symbol) AS n_scored
  FROM grid_search_in_sample
  QUALIFY row_number()
    OVER (PARTITION BY symbol ORDER BY sharpe DESC NULLS LAST, long_w, short_w) = 1
)
SELECT symbol, CASE WHEN n_scored > 0 THEN 'ok' ELSE 'no_score' END AS status, n_scored,
       CASE WHEN n_scored > 0 THEN short_w END AS short_w,
       CASE WHEN n_scored > 0 THEN long_w END AS long_w, sharpe
FROM best
