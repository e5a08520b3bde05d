SELECT symbol, trade_date, split, split_pos, evaluated, label FROM split_features
