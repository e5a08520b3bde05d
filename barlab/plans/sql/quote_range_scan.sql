SELECT download_id, symbol, trade_date, open_price, high_price, low_price, close_price, volume
FROM requested_tickers JOIN usable_bars USING (symbol)
WHERE trade_date >= start_date AND trade_date < end_date
