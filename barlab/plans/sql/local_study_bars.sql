SELECT * FROM load_price_files WHERE trade_date >= DATE '2020-11-18'
