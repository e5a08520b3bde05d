SELECT symbol, trade_date, file_id, amounts[1] AS open_price, amounts[2] AS high_price,
       amounts[3] AS low_price, amounts[4] AS close_price,
       try_cast(trunc(amounts[5]) AS BIGINT) AS volume
FROM file_records JOIN newest_files USING (file_id)
WHERE date_text IS NOT NULL
QUALIFY bool_and(trade_date IS NOT NULL) OVER (PARTITION BY file_id)
    AND row_number() OVER (PARTITION BY file_id, trade_date ORDER BY line_no DESC) = 1
    AND trade_date >= DATE '2020-01-01' AND list_count(amounts) = 5 AND amounts[4] > 0
