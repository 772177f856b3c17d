SELECT count(*) AS trading_days FROM stored_index_values
