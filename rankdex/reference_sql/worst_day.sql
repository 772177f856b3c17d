SELECT date AS worst_day, round_even(daily_return, 2) AS worst_return FROM stored_index_values
WHERE daily_return IS NOT NULL ORDER BY daily_return, date LIMIT 1
