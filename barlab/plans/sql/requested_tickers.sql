SELECT DISTINCT download_id, symbol, requested_at,
       coalesce(start_date, DATE '2020-01-01') AS start_date,
       coalesce(end_date, DATE '2025-11-17') AS end_date
FROM (SELECT *, unnest(tickers) AS symbol FROM downloads)
WHERE symbol IS NOT NULL
