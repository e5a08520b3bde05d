SELECT * EXCLUDE (download_id, requested_at)
FROM download_quotes
QUALIFY rank() OVER (PARTITION BY symbol ORDER BY requested_at DESC, download_id DESC) = 1
