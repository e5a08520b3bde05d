SELECT symbol, short_w, long_w, short_w < long_w AS valid, sharpe
FROM (SELECT DISTINCT symbol, short_w, long_w FROM feature_pairs)
LEFT JOIN (SELECT * FROM split_scores WHERE split = 'train') USING (symbol, short_w, long_w)
