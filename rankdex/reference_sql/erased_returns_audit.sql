WITH l AS (
    SELECT date, index_value, daily_return, lag(date) OVER (ORDER BY date) AS prev_date,
           lag(index_value) OVER (ORDER BY date) AS prev_level
    FROM stored_index_values
)
SELECT date, prev_date,
       round(CAST(CAST((index_value / nullif(prev_level, 0) - 1) * 100 AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS recomputed_return
FROM l WHERE daily_return IS NULL AND prev_date IS NOT NULL
