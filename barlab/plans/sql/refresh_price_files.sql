WITH files AS (
  SELECT *, requested_at >= TIMESTAMP '2025-11-21' AS is_later
  FROM download_quotes
  QUALIFY rank() OVER (PARTITION BY symbol, is_later ORDER BY requested_at DESC, download_id DESC) = 1
), days AS (
  SELECT symbol, bool_or(NOT is_later) AS in_old, bool_or(is_later) AS in_new,
         max(close_price) FILTER (is_later) IS DISTINCT FROM max(close_price) FILTER (NOT is_later) AS differs
  FROM files
  GROUP BY symbol, trade_date
), changes AS (
  SELECT symbol,
         CASE WHEN NOT bool_or(in_new) THEN 'kept' WHEN bool_or(in_old) THEN 'replaced' ELSE 'added' END AS outcome,
         if(outcome = 'replaced', count(*) FILTER (NOT in_new), 0) AS n_lost,
         count(*) FILTER (in_old AND in_new AND differs) AS n_revised
  FROM days
  GROUP BY symbol
), current AS (
  SELECT * FROM files QUALIFY is_later = max(is_later) OVER (PARTITION BY symbol)
)
SELECT symbol, outcome, download_id, count(*) AS n_rows, min(trade_date) AS first_date,
       max(trade_date) AS last_date, n_lost, n_revised
FROM current JOIN changes USING (symbol)
GROUP BY ALL
