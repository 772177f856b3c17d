WITH members AS (
    SELECT * FROM (
        SELECT date, ticker, price,
               row_number() OVER (PARTITION BY date ORDER BY market_cap DESC NULLS LAST, ticker) AS rank
        FROM stored_market_data
        WHERE date >= DATE '2023-01-01' AND date <= DATE '2024-12-31'
    ) WHERE rank <= 100
),
levels AS (
    SELECT date,
           CASE WHEN count(price) > 0 THEN
               CAST((2 * sum(CAST(round(price * 100) AS BIGINT)) + count(price)) // (2 * count(price)) AS DOUBLE) / 100
           END AS index_value
    FROM members GROUP BY date
),
chained AS (
    SELECT date, index_value,
           lag(index_value) OVER (ORDER BY date) AS prev,
           first_value(index_value) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first
    FROM levels
)
SELECT date, index_value,
       round(CAST(CAST((index_value / nullif(prev, 0) - 1) * 100 AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS daily_return,
       round(CAST(CAST(index_value - prev AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS daily_change,
       round(CAST(CAST((index_value / nullif(first, 0) - 1) * 100 AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS cumulative_return
FROM chained
