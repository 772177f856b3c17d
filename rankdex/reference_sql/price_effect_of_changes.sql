WITH cal AS (
    SELECT date, lag(date) OVER (ORDER BY date) AS prev_date FROM (SELECT DISTINCT date FROM stored_composition)
),
events AS (
    SELECT c.date, m.ticker, 'added' AS change FROM cal c JOIN stored_composition m ON m.date = c.date
    WHERE c.prev_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stored_composition p WHERE p.date = c.prev_date AND p.ticker = m.ticker)
    UNION
    SELECT c.date, m.ticker, 'removed' FROM cal c JOIN stored_composition m ON m.date = c.prev_date
    WHERE NOT EXISTS (SELECT 1 FROM stored_composition p WHERE p.date = c.date AND p.ticker = m.ticker)
),
days AS (SELECT date, row_number() OVER (ORDER BY date) AS day FROM (SELECT DISTINCT date FROM stored_market_data)),
prices AS (SELECT ticker, day, price FROM stored_market_data JOIN days USING (date) WHERE price > 0 AND NOT isnan(price)),
dated AS (SELECT ticker, change, day FROM events JOIN days USING (date)),
moves AS (
    SELECT e.day, r.i AS nth, b.ticker, p.price / b.price - 1 AS move
    FROM (SELECT DISTINCT day FROM dated) e CROSS JOIN range(-10, 21) r(i)
    JOIN prices b ON b.day = e.day - 1 JOIN prices p ON p.ticker = b.ticker AND p.day = e.day + r.i
),
market AS (SELECT day, nth, avg(move) AS market FROM moves GROUP BY day, nth),
excess AS (SELECT d.change, m.nth, m.move - k.market AS excess FROM dated d JOIN moves m USING (ticker, day) JOIN market k ON k.day = m.day AND k.nth = m.nth)
SELECT c.change, CAST(i AS INT) AS day, count(excess) AS events, round(100 * avg(excess), 6) AS mean_excess,
       round(100 * stddev_samp(excess) / sqrt(count(excess)), 6) AS standard_error
FROM (VALUES ('added'), ('removed')) c(change) CROSS JOIN range(-10, 21) r(i) LEFT JOIN excess e ON e.change = c.change AND e.nth = r.i
GROUP BY c.change, i
