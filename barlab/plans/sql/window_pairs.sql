SELECT short_w::INT AS short_w, unnest(generate_series(30, 100, 10))::INT AS long_w
FROM generate_series(5, 40, 5) shorts(short_w)
