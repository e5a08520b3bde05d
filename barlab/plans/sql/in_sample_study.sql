-- where study_bars is source_fallback
SELECT * FROM strategy_comparison
