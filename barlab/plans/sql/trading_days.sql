WITH RECURSIVE smoothed AS (
  SELECT symbol, 14::BIGINT AS pos, avg(gain) AS gains, avg(loss) AS losses
  FROM price_changes
  WHERE price_changes.pos BETWEEN 1 AND 14
  GROUP BY symbol
  UNION ALL
  SELECT c.symbol, c.pos, (13 * gains + gain) / 14, (13 * losses + loss) / 14
  FROM smoothed s JOIN price_changes c ON c.symbol = s.symbol AND c.pos = s.pos + 1
)
SELECT symbol, trade_date, close_price, coalesce(ret, 0) AS ret,
       100 * gains / nullif(gains + losses, 0) AS rsi
FROM price_changes LEFT JOIN smoothed USING (symbol, pos)
