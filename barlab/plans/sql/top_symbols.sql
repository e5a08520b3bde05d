SELECT coalesce(i.market, 'unknown') AS market,
       (row_number() OVER ranking)::INT AS place, symbol, title, short_w, long_w, sharpe
FROM best_pair_in_sample LEFT JOIN instruments i USING (symbol)
WHERE status = 'ok'
WINDOW ranking AS (PARTITION BY coalesce(i.market, 'unknown') ORDER BY sharpe DESC, symbol)
QUALIFY place <= 10
