SELECT symbol, trade_date, split,
       list([ret_z, rsi_z, macd_z, volatility_z]) OVER before AS inputs, label
FROM scaled_features JOIN split_features USING (symbol, trade_date, split)
WINDOW before AS (
  PARTITION BY symbol, split ORDER BY trade_date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING
)
QUALIFY anchor
