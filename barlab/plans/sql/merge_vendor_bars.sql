WITH target AS (
  SELECT symbol, trade_date, loaded_at, {
           open_price: CASE WHEN isfinite(open_price) THEN open_price END,
           high_price: CASE WHEN isfinite(high_price) THEN high_price END,
           low_price: CASE WHEN isfinite(low_price) THEN low_price END,
           close_price: CASE WHEN isfinite(close_price) THEN close_price END,
           adj_close: CASE WHEN isfinite(adj_close) THEN adj_close END,
           volume: volume
         } AS kept
  FROM latest_loads
), updates AS (
  SELECT symbol, trade_date, requested_at,
         struct_pack(open_price, high_price, low_price, close_price, adj_close, volume) AS quoted
  FROM download_quotes
  QUALIFY row_number()
    OVER (PARTITION BY symbol, trade_date ORDER BY requested_at DESC, download_id DESC) = 1
), decided AS (
  SELECT *, CASE WHEN loaded_at IS NULL THEN 'inserted'
                 WHEN requested_at > loaded_at AND kept IS DISTINCT FROM quoted THEN 'updated'
                 ELSE 'kept' END AS outcome
  FROM target FULL JOIN updates USING (symbol, trade_date)
)
SELECT symbol, trade_date, outcome, unnest(CASE WHEN outcome = 'kept' THEN kept ELSE quoted END)
FROM decided
