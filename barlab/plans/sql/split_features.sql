WITH cut AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY symbol ORDER BY trade_date)
                      <= floor(0.8 * count(*) OVER (PARTITION BY symbol))
                 THEN 'train' ELSE 'test' END AS split
  FROM indicator_features
)
SELECT *, (row_number() OVER part - 1)::INT AS split_pos,
       split_pos >= 60 AND lead(trade_date) OVER part IS NOT NULL AS anchor,
       anchor AND split = 'test' AS evaluated,
       CASE WHEN lead(close_price) OVER part > close_price THEN 1 ELSE 0 END AS label
FROM cut
WINDOW part AS (PARTITION BY symbol, split ORDER BY trade_date)
