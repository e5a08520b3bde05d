SELECT symbol, trade_date, bar_id, open_price, high_price, low_price, close_price, volume
FROM latest_loads
WHERE volume IS NOT NULL AND close_price > 0
  AND isfinite(open_price) AND isfinite(high_price)
  AND isfinite(low_price) AND isfinite(close_price)
