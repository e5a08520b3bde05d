-- where study_bars is fund_bars
SELECT * FROM strategy_comparison
