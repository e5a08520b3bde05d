SELECT symbol, count(*) OVER own AS n_bars, trade_date, close_price, ema_12, ema_26, macd, rsi
FROM usable_bars JOIN ema_macd USING (symbol, trade_date) JOIN rsi_wilder USING (symbol, trade_date)
WINDOW own AS (PARTITION BY symbol)
QUALIFY trade_date = max(trade_date) OVER own
