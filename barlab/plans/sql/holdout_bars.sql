SELECT * FROM usable_bars WHERE trade_date >= DATE '2020-01-01'
