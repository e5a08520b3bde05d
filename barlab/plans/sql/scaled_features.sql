SELECT symbol, trade_date, split,
       max((ret - mean) / scale) FILTER (feature = 'ret') AS ret_z,
       max((rsi - mean) / scale) FILTER (feature = 'rsi') AS rsi_z,
       max((macd - mean) / scale) FILTER (feature = 'macd') AS macd_z,
       max((volatility - mean) / scale) FILTER (feature = 'volatility') AS volatility_z
FROM split_features JOIN scaler_fit USING (symbol)
GROUP BY ALL
