SELECT * EXCLUDE (adj_close)
FROM ingest_quotes
WHERE trade_date >= DATE '2020-11-18' AND close_price > 0 AND volume IS NOT NULL
  AND open_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL
