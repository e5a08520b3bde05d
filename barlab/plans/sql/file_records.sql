-- Data lines bound to their header. The amounts are Open, High, Low, Close and Volume.
SELECT file_id, body.line_no,
       nullif(body.cells[list_position(header.cells, 'Date')], '') AS date_text,
       try_cast(regexp_extract(date_text, '^\d{4}-\d{2}-\d{2}') AS DATE) AS trade_date,
       [CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
              AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END
        FOR cell IN [body.cells[list_position(header.cells, name)]
                     FOR name IN ['Open', 'High', 'Low', 'Close', 'Volume']]] AS amounts
FROM file_lines body JOIN file_lines header USING (file_id)
WHERE header.line_no = 1 AND body.line_no > 1
