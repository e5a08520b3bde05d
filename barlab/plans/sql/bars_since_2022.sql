SELECT * FROM usable_bars WHERE trade_date >= DATE '2022-01-01'
