WITH eligible AS (
    SELECT DISTINCT print_id, ticker, ts, price, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date FROM trade_prints
    WHERE (cond IS NULL OR cond = 'CORR') AND price IS NOT NULL AND NOT isnan(price) AND price > 0
      AND epoch_us(received_at) - epoch_us(ts) <= 172800000000
),
member_prints AS (SELECT e.* FROM eligible e SEMI JOIN stored_composition c USING (ticker, date)),
days AS (SELECT DISTINCT date FROM member_prints),
marks AS (
    SELECT date, epoch_us(CAST(date AS TIMESTAMP)) + (870 + m) * 60000000 AS mark FROM days, range(1, 391) r(m)
),
members AS (SELECT DISTINCT c.date, c.ticker FROM stored_composition c SEMI JOIN days USING (date)),
opening AS (
    SELECT m.date, m.ticker, arg_max(p.price, p.date) AS price
    FROM members m LEFT JOIN stored_market_data p ON p.ticker = m.ticker AND p.date < m.date AND p.price IS NOT NULL AND NOT isnan(p.price)
    GROUP BY m.date, m.ticker
),
last_price AS (
    SELECT date, ticker, epoch_us(ts) AS mark, arg_max(price, print_id) AS price FROM member_prints GROUP BY ALL
),
asked AS (SELECT marks.date, marks.mark, o.ticker, o.price AS opening FROM marks JOIN opening o USING (date)),
priced AS (
    SELECT a.date, a.mark, coalesce(l.price, a.opening) AS price, l.price IS NOT NULL AS traded
    FROM asked a ASOF LEFT JOIN last_price l ON a.ticker = l.ticker AND a.date = l.date AND a.mark > l.mark
)
SELECT make_timestamptz(mark) AS ts,
       CASE WHEN count(price) > 0 THEN
           CAST((2 * sum(CAST(round(price * 10000) AS HUGEINT)) + 100 * count(price)) // (200 * count(price)) AS DOUBLE) / 100
       END AS index_value,
       count(price) AS priced, count(*) FILTER (traded) AS traded
FROM priced GROUP BY mark
