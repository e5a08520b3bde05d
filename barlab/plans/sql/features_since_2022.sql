-- where holdout_bars is bars_since_2022
SELECT * FROM indicator_features
