WITH marked AS (
  SELECT *, held > gated_held AS blocked,
         lag(held > gated_held) OVER (PARTITION BY symbol ORDER BY trade_date) AS was_blocked
  FROM best_pair_days
)
SELECT symbol, count(*) FILTER (held = 1) AS n_held, count(*) FILTER (blocked) AS n_blocked,
       count(*) FILTER (blocked AND NOT was_blocked) AS n_spells,
       coalesce(sum(ret) FILTER (blocked AND ret > 0), 0) AS gains_missed,
       coalesce(sum(-ret) FILTER (blocked AND ret < 0), 0) AS losses_avoided
FROM marked
GROUP BY symbol
