SELECT symbol, pos + 1 AS line_no, strftime(trade_date, '%Y-%m-%d') AS date_text,
       open_price, high_price, low_price, close_price, volume
FROM clean_bars
