SELECT pair_days.* FROM pair_days JOIN best_pair_in_sample USING (symbol, short_w, long_w)
