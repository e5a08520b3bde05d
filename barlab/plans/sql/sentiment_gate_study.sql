WITH placed AS (
  SELECT symbol, trade_date, ret, gated_signal, coalesce(market, 'unknown') AS market
  FROM best_pair_days LEFT JOIN instruments USING (symbol)
), marked AS (
  SELECT *, gated_signal = 1 AND coalesce(100 * n_up < min_breadth_pct * n_symbols, false) AS blocked
  FROM placed LEFT JOIN market_breadth USING (market, trade_date),
       (VALUES (0), (30), (50)) gates(min_breadth_pct)
), earned AS (
  SELECT *, ret * lag(if(blocked, 0, gated_signal), 1, 0)
                    OVER (PARTITION BY symbol, min_breadth_pct ORDER BY trade_date) AS r
  FROM marked
), grown AS (
  SELECT *, product(1 + r) OVER (PARTITION BY symbol, min_breadth_pct ORDER BY trade_date) AS equity
  FROM earned
), peaked AS (
  SELECT *, max(equity) OVER (PARTITION BY symbol, min_breadth_pct ORDER BY trade_date) AS peak
  FROM grown
)
SELECT symbol, min_breadth_pct, market, count(*) FILTER (blocked) AS n_blocked,
       pow(product(1 + r), 252 / count(*)) - 1 AS ann_return,
       stddev_samp(r) * sqrt(252) AS ann_volatility,
       ann_return / nullif(ann_volatility, 0) AS sharpe,
       min(equity / greatest(1, peak) - 1) AS max_drawdown
FROM peaked
GROUP BY symbol, min_breadth_pct, market
