SELECT * FROM close_to_ohlcv WHERE trade_date >= DATE '2020-11-18'
