WITH given AS (
  SELECT * FROM (
    SELECT symbol, trade_date, close_price, 'local' AS origin FROM load_price_files
    UNION ALL
    SELECT symbol, trade_date, close_price, 'vendor' FROM ingest_quotes
    WHERE close_price > 0 AND volume IS NOT NULL
      AND open_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL
    UNION ALL
    SELECT symbol, trade_date, close_price, 'stored' FROM usable_bars
  ) WHERE trade_date >= DATE '2020-01-01'
), covered AS (
  SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date
  FROM given GROUP BY symbol, origin
), examined AS (
  SELECT symbol, trade_date, count(*) AS n_bars,
         max(close_price) FILTER (origin = 'local') AS local_close,
         max(close_price) FILTER (origin = 'vendor') AS vendor_close,
         max(close_price) FILTER (origin = 'stored') AS stored_close,
         max(close_price) - min(close_price) > 1e-6 * min(close_price) AS has_conflict
  FROM given GROUP BY ALL
), judged AS (
  SELECT *, (SELECT count(*)::INT FROM covered
             WHERE covered.symbol = examined.symbol
               AND trade_date BETWEEN first_date AND last_date) AS n_covering
  FROM examined
)
SELECT symbol, trade_date, local_close, vendor_close, stored_close, n_covering,
       n_covering > n_bars AS has_gap, has_conflict
FROM judged
WHERE has_gap OR has_conflict
