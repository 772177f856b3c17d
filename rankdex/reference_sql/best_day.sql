SELECT date AS best_day, round_even(daily_return, 2) AS best_return FROM stored_index_values
WHERE daily_return IS NOT NULL ORDER BY daily_return DESC, date LIMIT 1
