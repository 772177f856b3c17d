SELECT max(date) AS latest_date,
       coalesce(round_even(arg_max(cumulative_return, date), 2), 0.0) AS total_return
FROM stored_index_values
