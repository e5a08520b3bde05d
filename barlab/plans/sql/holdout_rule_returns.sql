SELECT symbol, trade_date, best.ret AS benchmark_ret, usual.held * usual.ret AS default_ret,
       best.held * best.ret AS optimized_ret, best.gated_held * best.ret AS optimized_rsi_ret
FROM best_pair_train
JOIN split_pair_days best USING (symbol, short_w, long_w)
JOIN split_pair_days usual USING (symbol, trade_date)
WHERE best.evaluated AND usual.short_w = 20 AND usual.long_w = 60
