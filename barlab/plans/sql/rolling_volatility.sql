-- where study_bars is usable_bars
SELECT symbol, trade_date, volatility FROM rolling_indicators
