WITH comp AS (SELECT DISTINCT date, ticker FROM stored_composition),
cal AS (SELECT date, row_number() OVER (ORDER BY date) AS day_no FROM (SELECT DISTINCT date FROM comp)),
numbered AS (
    SELECT c.ticker, c.date, cal.day_no - row_number() OVER (PARTITION BY c.ticker ORDER BY cal.day_no) AS run
    FROM comp c JOIN cal USING (date)
)
SELECT ticker, min(date) AS start_date, max(date) AS end_date, count(*) AS days FROM numbered GROUP BY ticker, run
