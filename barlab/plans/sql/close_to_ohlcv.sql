SELECT symbol, trade_date, close_price AS open_price, close_price AS high_price,
       close_price AS low_price, close_price, 1000000::BIGINT AS volume
FROM close_series
WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY mark_id DESC) = 1
    AND isfinite(close_price) AND close_price > 0
