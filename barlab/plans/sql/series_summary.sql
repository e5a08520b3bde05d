SELECT symbol, count(*) AS n_bars, min(trade_date) AS first_date, max(trade_date) AS last_date,
       count(split) AS n_features, count(*) FILTER (split = 'train') AS n_train,
       count(*) FILTER (split = 'test') AS n_test, count(*) FILTER (evaluated) AS n_eval,
       min(trade_date) FILTER (evaluated) AS eval_first_date,
       max(trade_date) FILTER (evaluated) AS eval_last_date
FROM holdout_bars LEFT JOIN split_features USING (symbol, trade_date)
GROUP BY symbol
