WITH m AS (
    SELECT strftime(date, '%Y-%m') AS month, min(date) AS first_date, max(date) AS last_date, count(*) AS days,
           arg_max(index_value, date) AS last_level
    FROM stored_index_values WHERE index_value IS NOT NULL GROUP BY 1
)
SELECT month, first_date, last_date, days, last_level,
       (last_level / nullif(lag(last_level) OVER (ORDER BY month), 0) - 1) * 100 AS month_return
FROM m
