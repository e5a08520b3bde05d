WITH plateaus AS (
  SELECT c.symbol, c.short_w, c.long_w, c.sharpe,
         avg(n.sharpe) AS plateau_mean, min(n.sharpe) AS plateau_min, count(n.sharpe) AS n_cells
  FROM grid_search_in_sample c JOIN grid_search_in_sample n ON n.symbol = c.symbol
  WHERE c.sharpe IS NOT NULL AND abs(n.short_w - c.short_w) <= 5 AND abs(n.long_w - c.long_w) <= 10
  GROUP BY ALL
), tied AS (
  SELECT * FROM plateaus QUALIFY plateau_mean >= max(plateau_mean) OVER (PARTITION BY symbol) - 1e-9
)
SELECT * FROM tied QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY long_w, short_w) = 1
