SELECT 20 AS short_w, 60 AS long_w
