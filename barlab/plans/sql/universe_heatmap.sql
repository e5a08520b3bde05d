SELECT short_w, long_w, count(s.sharpe) AS n_scored, count(*) FILTER (s.sharpe > 0) AS n_positive,
       count(b.sharpe) AS n_best, avg(s.sharpe) AS mean_sharpe, median(s.sharpe) AS median_sharpe
FROM window_pairs
LEFT JOIN grid_search_in_sample s USING (short_w, long_w)
LEFT JOIN best_pair_in_sample b USING (symbol, short_w, long_w)
WHERE short_w < long_w
GROUP BY short_w, long_w
