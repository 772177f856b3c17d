SELECT round_even(avg(CAST(daily_return AS DECIMAL(18, 2))), 2)::DOUBLE AS mean_daily_return,
       count(daily_return) AS return_days
FROM stored_index_values
