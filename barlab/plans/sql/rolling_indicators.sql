SELECT symbol, trade_date, close_price, ret,
       CASE WHEN pos >= 13
            THEN 100 * sum(gain) OVER last_14 / nullif(sum(gain + loss) OVER last_14, 0) END AS rsi,
       CASE WHEN pos >= 20 THEN stddev_samp(ret) OVER last_20 END AS volatility
FROM price_changes
WINDOW last_14 AS (PARTITION BY symbol ORDER BY trade_date ROWS 13 PRECEDING),
       last_20 AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING)
