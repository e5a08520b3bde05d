-- Every pair's signals and positions on every trading day, without and with the gate.
WITH means AS (
  SELECT *, avg(close_price) OVER short AS short_mean,
         CASE WHEN count(*) OVER long = long_w THEN avg(close_price) OVER long END AS long_mean
  FROM trading_days JOIN symbol_pairs USING (symbol)
  WINDOW own AS (PARTITION BY symbol, short_w, long_w ORDER BY trade_date),
         short AS (own ROWS short_w - 1 PRECEDING),
         long AS (own ROWS long_w - 1 PRECEDING)
), signals AS (
  SELECT *, CASE WHEN short_mean - long_mean > 1e-12 * long_mean THEN 1 ELSE 0 END AS signal,
         CASE WHEN rsi < 75 - 1e-9 THEN signal ELSE 0 END AS gated_signal
  FROM means
)
SELECT *, lag(signal, 1, 0) OVER run AS held, lag(gated_signal, 1, 0) OVER run AS gated_held,
       lag(rsi) OVER run AS prior_rsi
FROM signals
WINDOW run AS (PARTITION BY symbol, short_w, long_w ORDER BY trade_date)
