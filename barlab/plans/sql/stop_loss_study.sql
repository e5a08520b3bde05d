WITH numbered AS (
  SELECT *, sum((gated_signal > gated_held)::INT) OVER (PARTITION BY symbol ORDER BY trade_date) AS trade
  FROM best_pair_days
), entered AS (
  SELECT *, first(close_price) OVER (PARTITION BY symbol, trade ORDER BY trade_date) AS entry_close
  FROM numbered
), marked AS (
  SELECT *, gated_signal = 1 AND bool_or(close_price / entry_close < 1 - stop_pct / 100 - 1e-9)
              OVER (PARTITION BY symbol, stop_pct, trade ORDER BY trade_date) AS stopped
  FROM entered, (VALUES (5), (10), (20), (100)) stops(stop_pct)
), earned AS (
  SELECT *, ret * lag(if(stopped, 0, gated_signal), 1, 0)
                    OVER (PARTITION BY symbol, stop_pct ORDER BY trade_date) AS r
  FROM marked
), grown AS (
  SELECT *, product(1 + r) OVER (PARTITION BY symbol, stop_pct ORDER BY trade_date) AS equity
  FROM earned
), peaked AS (
  SELECT *, max(equity) OVER (PARTITION BY symbol, stop_pct ORDER BY trade_date) AS peak FROM grown
)
SELECT symbol, stop_pct, max(trade)::BIGINT AS n_trades,
       count(DISTINCT trade) FILTER (stopped) AS n_stopped,
       pow(product(1 + r), 252 / count(*)) - 1 AS ann_return,
       stddev_samp(r) * sqrt(252) AS ann_volatility,
       ann_return / nullif(ann_volatility, 0) AS sharpe,
       min(equity / greatest(1, peak) - 1) AS max_drawdown
FROM peaked
GROUP BY symbol, stop_pct
