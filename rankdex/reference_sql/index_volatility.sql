SELECT round_even(stddev_pop(daily_return), 2) AS volatility FROM stored_index_values
