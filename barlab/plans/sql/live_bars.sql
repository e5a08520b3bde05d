SELECT * FROM live_records WHERE accepted
