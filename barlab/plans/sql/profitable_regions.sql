WITH RECURSIVE positive AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY sharpe DESC, long_w, short_w) AS place
  FROM grid_search_in_sample
  WHERE sharpe > 0
), reached AS (
  SELECT symbol, place AS origin, place, short_w, long_w, sharpe FROM positive
  UNION
  SELECT p.symbol, r.origin, p.place, p.short_w, p.long_w, p.sharpe
  FROM reached r JOIN positive p ON p.symbol = r.symbol
  WHERE abs(p.short_w - r.short_w) / 5 + abs(p.long_w - r.long_w) / 10 = 1
)
SELECT symbol, arg_min(short_w, place) AS short_w, arg_min(long_w, place) AS long_w,
       max(sharpe) AS peak_sharpe, count(*) AS n_cells, avg(sharpe) AS mean_sharpe
FROM reached
GROUP BY symbol, origin
HAVING origin = min(place)
