WITH cells AS (
  SELECT 'in_sample' AS study, symbol, short_w, 'long_' || long_w AS name, sharpe
  FROM grid_search_in_sample
  UNION ALL
  SELECT 'train', symbol, short_w, 'long_' || long_w, sharpe
  FROM grid_search_train
)
SELECT *
FROM cells PIVOT (max(sharpe) FOR name IN (
  'long_30', 'long_40', 'long_50', 'long_60', 'long_70', 'long_80', 'long_90', 'long_100'
))
