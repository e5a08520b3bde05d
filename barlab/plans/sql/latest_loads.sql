SELECT *
FROM daily_bars
WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY loaded_at DESC, bar_id DESC) = 1
