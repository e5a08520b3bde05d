SELECT download_id, requested_at, symbol, date_text::DATE AS trade_date,
       open_price, high_price, low_price, close_price, adj_close, volume
FROM flatten_vendor_frames JOIN requested_tickers USING (download_id, symbol)
WHERE trade_date >= start_date AND trade_date < end_date
  AND coalesce(open_price, high_price, low_price, close_price, adj_close, volume) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY download_id, symbol, trade_date ORDER BY row_no DESC) = 1
