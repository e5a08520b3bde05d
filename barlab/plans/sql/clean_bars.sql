SELECT symbol, trade_date,
       (row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1)::INT AS pos,
       open_price, high_price, low_price, close_price, volume
FROM usable_bars
