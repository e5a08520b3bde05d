-- where study_bars is usable_bars
SELECT symbol, trade_date, ret, gain, loss FROM price_changes
