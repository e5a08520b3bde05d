WITH RECURSIVE climb AS (
  (SELECT symbol, sharpe AS start_sharpe, short_w, long_w, sharpe, 0 AS n_moves
   FROM dense_scores
   WHERE short_w % 5 = 0 AND long_w % 10 = 0
   QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY sharpe DESC, long_w, short_w) = 1)
  UNION ALL
  (SELECT c.symbol, start_sharpe, n.short_w, n.long_w, n.sharpe, n_moves + 1
   FROM climb c JOIN dense_scores n ON n.symbol = c.symbol
   WHERE abs(n.short_w - c.short_w) <= 1 AND abs(n.long_w - c.long_w) <= 1 AND n.sharpe > c.sharpe
   QUALIFY row_number()
     OVER (PARTITION BY c.symbol ORDER BY n.sharpe DESC, n.long_w, n.short_w) = 1)
)
SELECT * FROM climb QUALIFY n_moves = max(n_moves) OVER (PARTITION BY symbol)
