-- where study_bars is holdout_bars
SELECT symbol, trade_date, close_price, ret, rsi, macd, volatility
FROM rolling_indicators JOIN exponential_averages USING (symbol, trade_date)
WHERE rsi IS NOT NULL AND volatility IS NOT NULL
