-- where study_bars is usable_bars
SELECT * FROM exponential_averages
