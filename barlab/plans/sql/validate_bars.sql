WITH marked AS (
  SELECT *,
         count(DISTINCT bar_id) OVER day AS versions,
         count(DISTINCT CASE WHEN isfinite(close_price) THEN close_price END) OVER day AS closes,
         volume IS NOT NULL AND isfinite(open_price) AND isfinite(high_price)
           AND isfinite(low_price) AND isfinite(close_price) AS complete
  FROM daily_bars
  WINDOW day AS (PARTITION BY symbol, trade_date)
)
SELECT symbol,
       count(*) AS n_rows,
       count(*) - count(DISTINCT bar_id) AS n_repeats,
       count(DISTINCT bar_id) FILTER (trade_date IS NULL) AS n_no_date,
       count(DISTINCT bar_id) FILTER (complete IS NOT TRUE) AS n_incomplete,
       count(DISTINCT bar_id) FILTER (isfinite(close_price) AND close_price <= 0) AS n_bad_close,
       count(DISTINCT trade_date) AS n_dates,
       count(DISTINCT trade_date) FILTER (versions > 1) AS n_repeated_dates,
       count(DISTINCT trade_date) FILTER (closes > 1) AS n_conflicting_dates
FROM marked
GROUP BY symbol
