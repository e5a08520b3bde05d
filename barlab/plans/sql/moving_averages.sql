WITH means AS (
  SELECT symbol, trade_date, 'sma_' || n AS name,
         CASE WHEN count(*) OVER last_n = n THEN avg(close_price) OVER last_n END AS mean
  FROM usable_bars, unnest([5, 10, 15, 20, 25, 30, 35, 40, 50, 60, 70, 80, 90, 100]) lengths(n)
  WINDOW last_n AS (PARTITION BY symbol, n ORDER BY trade_date ROWS n - 1 PRECEDING)
)
SELECT *
FROM means PIVOT (max(mean) FOR name IN (
  'sma_5', 'sma_10', 'sma_15', 'sma_20', 'sma_25', 'sma_30', 'sma_35', 'sma_40',
  'sma_50', 'sma_60', 'sma_70', 'sma_80', 'sma_90', 'sma_100'
))
