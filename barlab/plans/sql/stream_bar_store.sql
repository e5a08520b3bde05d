SELECT * FROM usable_bars
