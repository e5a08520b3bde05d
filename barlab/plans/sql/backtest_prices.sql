-- where window_pairs is default_pair
SELECT symbol, false AS gated, trade_date, signal, held, held * ret AS strategy_ret FROM pair_days
UNION ALL
SELECT symbol, true, trade_date, gated_signal, gated_held, gated_held * ret FROM pair_days
