WITH totals AS (
  SELECT release_no, symbol, cut_date, start_date, rsi_limit, short_w, long_w,
         count(*) FILTER (trade_date >= cut_date) AS n_days,
         product(1 + ret) FILTER (trade_date >= cut_date) - 1 AS benchmark_return,
         product(1 + held * ret) FILTER (trade_date >= cut_date) - 1 AS optimized_return,
         product(1 + gated_held * ret) FILTER (trade_date >= cut_date) - 1 AS optimized_rsi_return,
         stddev_samp(held * ret) FILTER (trains) AS deviation,
         if(deviation = 0, 0, avg(held * ret) FILTER (trains) / deviation * sqrt(252)) AS sharpe
  FROM release_pair_days
  GROUP BY release_no, symbol, cut_date, start_date, rsi_limit, short_w, long_w
  HAVING min(trade_date) < cut_date AND n_days > 0
), tied AS (
  SELECT *, max(optimized_return) FILTER (short_w = 20 AND long_w = 60) OVER own AS default_return
  FROM totals
  WINDOW own AS (PARTITION BY release_no, symbol)
  QUALIFY sharpe >= max(sharpe) OVER own - 1e-9
       OR (count(sharpe) OVER own = 0 AND short_w = 20 AND long_w = 60)
)
SELECT release_no, symbol, cut_date, start_date, rsi_limit, short_w, long_w, n_days,
       benchmark_return, default_return, optimized_return, optimized_rsi_return
FROM tied
QUALIFY row_number() OVER (PARTITION BY release_no, symbol ORDER BY short_w, long_w) = 1
