SELECT symbol, trade_date, 'local' AS source, * EXCLUDE (symbol, trade_date)
FROM load_price_files
WHERE trade_date >= DATE '2020-11-18'
UNION ALL
SELECT symbol, trade_date, 'vendor', * EXCLUDE (symbol, trade_date)
FROM vendor_bars
WHERE symbol NOT IN (SELECT symbol FROM price_files)
