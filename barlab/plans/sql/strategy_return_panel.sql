SELECT symbol, trade_date, usual.held * usual.ret AS default_ret,
       best.held * best.ret AS optimized_ret,
       best.gated_held * best.ret AS optimized_rsi_ret, best.ret AS benchmark_ret
FROM best_pair_days best JOIN pair_days usual USING (symbol, trade_date)
WHERE usual.short_w = 20 AND usual.long_w = 60
