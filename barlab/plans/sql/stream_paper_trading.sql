-- where study_bars is live_bars
-- where window_pairs is default_pair
SELECT symbol, count(*) AS n_accepted, n_stale, max(d.trade_date) AS trade_date,
       arg_max(d.signal, d.trade_date) AS signal, product(1 + held * ret) AS equity
FROM pair_days d
JOIN (SELECT symbol, count(*) FILTER (NOT accepted) AS n_stale FROM live_records GROUP BY symbol)
  USING (symbol)
GROUP BY symbol, n_stale
