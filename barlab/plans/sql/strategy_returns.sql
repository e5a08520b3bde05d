SELECT symbol, unnest(['default', 'optimized', 'optimized_rsi', 'benchmark']) AS strategy,
       trade_date, unnest([default_ret, optimized_ret, optimized_rsi_ret, benchmark_ret]) AS ret
FROM strategy_return_panel
