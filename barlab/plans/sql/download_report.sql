SELECT download_id, symbol, CASE WHEN count(trade_date) > 0 THEN 'ok' ELSE 'empty' END AS status,
       count(trade_date) AS n_quotes, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM requested_tickers LEFT JOIN download_quotes USING (download_id, symbol)
GROUP BY download_id, symbol
