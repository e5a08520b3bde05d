SELECT * FROM file_bars
