WITH signals AS (
  SELECT *, count(*) OVER long = long_w AND avg(close_price) OVER short - avg(close_price) OVER long
                                            > 1e-12 * avg(close_price) OVER long AS up
  FROM feature_pairs
  WHERE short_w < long_w
  WINDOW run AS (PARTITION BY symbol, short_w, long_w ORDER BY trade_date),
         short AS (run ROWS short_w - 1 PRECEDING),
         long AS (run ROWS long_w - 1 PRECEDING)
), earned AS (
  SELECT symbol, short_w, long_w, year(trade_date)::INT AS trade_year, ret,
         ret * lag(up::INT, 1, 0)
           OVER (PARTITION BY symbol, short_w, long_w ORDER BY trade_date) AS r
  FROM signals
), years AS (
  SELECT symbol, short_w, long_w, trade_year, count(*) AS n_days,
         product(1 + r) - 1 AS strategy_return, product(1 + ret) - 1 AS benchmark_return
  FROM earned
  GROUP BY ALL
), scored AS (
  SELECT symbol, years.trade_year, count(*) AS n_train, n_days, short_w, long_w,
         CASE WHEN stddev_samp(r) = 0 THEN 0
              ELSE avg(r) / stddev_samp(r) * sqrt(252) END AS train_sharpe,
         strategy_return, benchmark_return
  FROM years JOIN earned USING (symbol, short_w, long_w)
  WHERE earned.trade_year < years.trade_year
  GROUP BY ALL
  HAVING count(*) >= 2
), tied AS (
  SELECT * FROM scored
  QUALIFY train_sharpe >= max(train_sharpe) OVER (PARTITION BY symbol, trade_year) - 1e-9
)
SELECT * FROM tied
QUALIFY row_number() OVER (PARTITION BY symbol, trade_year ORDER BY short_w, long_w) = 1
