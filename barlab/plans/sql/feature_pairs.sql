SELECT *, unnest((SELECT list(struct_pack(short_w, long_w)) FROM window_pairs), recursive := true)
FROM split_features
