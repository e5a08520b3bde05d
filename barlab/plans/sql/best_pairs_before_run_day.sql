-- where latest_loads is loads_before_run_day
SELECT symbol, short_w AS old_short_w, long_w AS old_long_w FROM best_pair_in_sample
