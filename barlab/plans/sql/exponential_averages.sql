WITH RECURSIVE smoothed AS (
  SELECT symbol, trade_date, pos, close_price AS ema_12, close_price AS ema_26
  FROM price_changes
  WHERE pos = 0
  UNION ALL
  SELECT c.symbol, c.trade_date, c.pos,
         2 / 13 * close_price + (1 - 2 / 13) * ema_12,
         2 / 27 * close_price + (1 - 2 / 27) * ema_26
  FROM smoothed s JOIN price_changes c ON c.symbol = s.symbol AND c.pos = s.pos + 1
)
SELECT symbol, trade_date, ema_12, ema_26, ema_12 - ema_26 AS macd
FROM smoothed
