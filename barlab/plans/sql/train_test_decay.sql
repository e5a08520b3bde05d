SELECT symbol, best.short_w, best.long_w, best.sharpe AS train_sharpe, own.sharpe AS test_sharpe,
       max(other.sharpe) AS best_test_sharpe,
       (1 + count(*) FILTER (other.sharpe > own.sharpe + 1e-9))::INT AS test_rank
FROM best_pair_train best
JOIN split_scores own USING (symbol, short_w, long_w)
JOIN split_scores other USING (symbol, split)
WHERE split = 'test' AND best.sharpe IS NOT NULL AND own.sharpe IS NOT NULL
GROUP BY ALL
