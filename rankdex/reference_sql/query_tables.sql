SELECT * FROM stored_index_values ORDER BY date
