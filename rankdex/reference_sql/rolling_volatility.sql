WITH w AS (
    SELECT date,
           count(daily_return) OVER (ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS n,
           stddev_pop(daily_return) OVER (ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sd
    FROM stored_index_values
)
SELECT date, n, CASE WHEN n >= 2 THEN sd END AS rolling_volatility FROM w
