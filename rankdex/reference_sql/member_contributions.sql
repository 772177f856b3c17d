WITH members AS (
    SELECT * FROM (
        SELECT date, ticker, price,
               row_number() OVER (PARTITION BY date ORDER BY market_cap DESC NULLS LAST, ticker) AS rank
        FROM stored_market_data
        WHERE date >= DATE '2023-01-01' AND date <= DATE '2024-12-31'
    ) WHERE rank <= 100
),
weights AS (
    SELECT date, ticker, price / count(price) OVER (PARTITION BY date) AS level_weight FROM members
),
cal AS (SELECT date, lag(date) OVER (ORDER BY date) AS prev FROM (SELECT DISTINCT date FROM weights)),
pairs AS (
    SELECT c.date, w.ticker FROM cal c JOIN weights w ON w.date = c.date WHERE c.prev IS NOT NULL
    UNION
    SELECT c.date, w.ticker FROM cal c JOIN weights w ON w.date = c.prev
)
SELECT p.date, p.ticker,
       CASE WHEN cur.ticker IS NOT NULL AND pre.ticker IS NOT NULL THEN 'held'
            WHEN cur.ticker IS NOT NULL THEN 'added' ELSE 'removed' END AS status,
       coalesce(cur.level_weight, 0.0) - coalesce(pre.level_weight, 0.0) AS contribution
FROM pairs p JOIN cal c ON c.date = p.date
LEFT JOIN weights cur ON cur.date = p.date AND cur.ticker = p.ticker
LEFT JOIN weights pre ON pre.date = c.prev AND pre.ticker = p.ticker
