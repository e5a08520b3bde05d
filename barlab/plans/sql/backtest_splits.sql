-- where window_pairs is default_pair
WITH days AS (
  SELECT symbol, unnest([false, true]) AS gated, trade_date, split,
         unnest([d.held, gated_held]) AS held,
         unnest([d.held * ret, gated_held * ret]) AS strategy_ret
  FROM split_pair_days d
)
SELECT *, CASE WHEN stddev_samp(strategy_ret) OVER whole = 0 THEN 0
               ELSE avg(strategy_ret) OVER whole / stddev_samp(strategy_ret) OVER whole * sqrt(252)
          END AS sharpe
FROM days
WINDOW whole AS (PARTITION BY symbol, split, gated)
