-- where window_pairs is all_window_pairs
SELECT * FROM grid_search_in_sample WHERE sharpe IS NOT NULL
