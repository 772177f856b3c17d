WITH total AS (SELECT count(DISTINCT date) AS n FROM stored_composition)
SELECT ticker, count(DISTINCT date) AS days, count(DISTINCT date) / (SELECT n FROM total) AS presence,
       min(date) AS first_date, max(date) AS last_date
FROM stored_composition GROUP BY ticker
