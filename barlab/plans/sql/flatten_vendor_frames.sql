WITH placed AS (
  SELECT download_id, row_no, bar_time,
         unnest(cells) AS cell, generate_subscripts(cells, 1) AS place
  FROM (SELECT DISTINCT ON (download_id, row_no) * FROM vendor_frames)
), firsts AS (
  SELECT download_id, row_no, bar_time, coalesce(cell.ticker, tickers[1]) AS symbol,
         cell.field AS field, CASE WHEN isfinite(cell.amount) THEN cell.amount END AS amount
  FROM placed LEFT JOIN downloads USING (download_id)
  WHERE cell IS NOT NULL AND symbol IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY download_id, row_no, symbol, field ORDER BY place) = 1
)
SELECT download_id, row_no, symbol, strftime(bar_time, '%Y-%m-%d') AS date_text,
       max(amount) FILTER (field = 'Open') AS open_price,
       max(amount) FILTER (field = 'High') AS high_price,
       max(amount) FILTER (field = 'Low') AS low_price,
       max(amount) FILTER (field = 'Close') AS close_price,
       max(amount) FILTER (field = 'Adj Close') AS adj_close,
       try_cast(trunc(max(amount) FILTER (field = 'Volume')) AS BIGINT) AS volume
FROM firsts
GROUP BY ALL
