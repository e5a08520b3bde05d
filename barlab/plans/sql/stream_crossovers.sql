-- where window_pairs is default_pair
-- where study_bars is usable_bars
SELECT symbol, trade_date, CASE WHEN signal = 1 THEN 'buy' ELSE 'sell' END AS side, close_price
FROM pair_days
WHERE signal != held
