SELECT symbol, trade_date, close_price, row_number() OVER history - 1 AS pos,
       close_price / lag(close_price) OVER history - 1 AS ret,
       greatest(close_price - lag(close_price) OVER history, 0) AS gain,
       greatest(lag(close_price) OVER history - close_price, 0) AS loss
FROM study_bars
WINDOW history AS (PARTITION BY symbol ORDER BY trade_date)
