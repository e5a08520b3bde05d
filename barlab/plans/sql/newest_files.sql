SELECT *
FROM price_files
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY saved_at DESC, file_id DESC) = 1
