SELECT DISTINCT symbol, short_w, long_w
FROM backtest_requests
WHERE 1 <= short_w AND short_w < long_w
