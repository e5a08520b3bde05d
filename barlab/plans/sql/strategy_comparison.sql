SELECT symbol, strategy,
       CASE strategy WHEN 'benchmark' THEN NULL WHEN 'default' THEN 20 ELSE short_w END AS short_w,
       CASE strategy WHEN 'benchmark' THEN NULL WHEN 'default' THEN 60 ELSE long_w END AS long_w,
       ann_return, ann_volatility, figures.sharpe
FROM performance_table figures JOIN best_pair_in_sample USING (symbol)
