SELECT symbol, best.sharpe - usual.sharpe AS sharpe_over_default,
       best.sharpe - held.sharpe AS sharpe_over_benchmark,
       gated.ann_return - best.ann_return AS gate_return_change,
       gated.ann_volatility - best.ann_volatility AS gate_volatility_change
FROM performance_table best
JOIN performance_table usual USING (symbol)
JOIN performance_table held USING (symbol)
JOIN performance_table gated USING (symbol)
WHERE best.strategy = 'optimized' AND usual.strategy = 'default'
  AND held.strategy = 'benchmark' AND gated.strategy = 'optimized_rsi'
