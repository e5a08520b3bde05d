-- where study_bars is local_study_bars
SELECT * FROM strategy_comparison
