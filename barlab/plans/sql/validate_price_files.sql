WITH texts AS (
  SELECT file_id, count(*) - 1 AS n_lines, arg_min(cells, line_no) AS header
  FROM file_lines
  GROUP BY file_id
), kept AS (
  SELECT file_id, count(*) AS n_bars, min(trade_date) AS first_date, max(trade_date) AS last_date
  FROM file_bars
  GROUP BY file_id
)
SELECT symbol, file_id,
       CASE WHEN file_id IS NULL THEN 'missing_file'
            WHEN header IS NULL THEN 'empty'
            WHEN NOT list_contains(header, 'Date') THEN 'no_date_column'
            WHEN NOT list_has_all(header, ['Open', 'High', 'Low', 'Close', 'Volume'])
              THEN 'missing_columns'
            WHEN file_id IN (SELECT file_id FROM file_records
                             WHERE date_text IS NOT NULL AND trade_date IS NULL) THEN 'bad_date'
            WHEN kept.n_bars IS NULL THEN 'no_rows'
            ELSE 'ok' END AS status,
       coalesce(n_lines, 0) AS n_lines, coalesce(n_bars, 0) AS n_bars, first_date, last_date
FROM instruments
FULL JOIN newest_files USING (symbol)
LEFT JOIN texts USING (file_id)
LEFT JOIN kept USING (file_id)
