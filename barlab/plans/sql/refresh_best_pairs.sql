SELECT symbol, last_load >= TIMESTAMP '2025-11-17' AS refreshed,
       old_short_w, old_long_w, short_w, long_w, sharpe
FROM best_pairs_before_run_day
FULL JOIN best_pair_in_sample USING (symbol)
JOIN (SELECT symbol, max(loaded_at) AS last_load FROM daily_bars GROUP BY symbol) USING (symbol)
