WITH days AS (
  SELECT symbol,
         unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE AS day
  FROM usable_bars
  GROUP BY symbol
)
SELECT d.symbol, d.day AS calendar_date, d.day = b.trade_date AS has_bar,
       b.close_price AS last_close
FROM days d ASOF JOIN usable_bars b ON d.symbol = b.symbol AND d.day >= b.trade_date
