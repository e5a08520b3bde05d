-- The cells of every non-empty line. Line 1 is the header.
WITH split AS (
  SELECT file_id,
         list_filter(regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'),
                     lambda line: line != '') AS lines
  FROM newest_files
)
SELECT file_id, line_no,
       list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1),
                      lambda cell: trim(cell, '"')) AS cells
FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split)
