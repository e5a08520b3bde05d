-- where study_bars is usable_bars
SELECT symbol, trade_date, rsi FROM rolling_indicators
