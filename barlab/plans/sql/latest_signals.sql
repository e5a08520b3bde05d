SELECT symbol, trade_date, short_w, long_w, short_mean, long_mean, rsi, gated_signal AS signal,
       ['flat', 'buy', 'sell', 'hold'][1 + 2 * gated_held + gated_signal] AS advice
FROM best_pair_days
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
