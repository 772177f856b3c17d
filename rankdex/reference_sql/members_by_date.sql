SELECT date, list_sort(list(DISTINCT ticker)) AS members, count(DISTINCT ticker) AS member_count
FROM stored_composition GROUP BY date
