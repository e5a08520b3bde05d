-- where symbol_pairs is requested_pairs
WITH earned AS (
  SELECT request_id, ret * CASE WHEN use_rsi_filter THEN gated_held ELSE held END AS r
  FROM backtest_requests JOIN pair_days USING (symbol, short_w, long_w)
), figures AS (
  SELECT request_id, product(1 + r) - 1 AS total_return,
         pow(product(1 + r), 252 / count(*)) - 1 AS ann_return,
         stddev_samp(r) * sqrt(252) AS ann_volatility
  FROM earned
  GROUP BY request_id
)
SELECT request_id,
       CASE WHEN (1 <= short_w AND short_w < long_w) IS NOT TRUE THEN 'invalid'
            WHEN total_return IS NULL THEN 'no_data' ELSE 'ok' END AS status,
       total_return, ann_return, ann_volatility, ann_return / nullif(ann_volatility, 0) AS sharpe
FROM backtest_requests LEFT JOIN figures USING (request_id)
