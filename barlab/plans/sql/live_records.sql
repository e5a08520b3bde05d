-- Usable records in load order. One is accepted if no earlier one has its date or a later date.
SELECT *, coalesce(trade_date > max(trade_date) OVER earlier, true) AS accepted
FROM (SELECT DISTINCT ON (bar_id) * FROM daily_bars)
WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND volume IS NOT NULL AND close_price > 0
  AND isfinite(open_price) AND isfinite(high_price)
  AND isfinite(low_price) AND isfinite(close_price)
WINDOW earlier AS (
  PARTITION BY symbol ORDER BY loaded_at, trade_date, bar_id
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
