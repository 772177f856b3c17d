WITH p AS (
    SELECT date, index_value,
           max(index_value) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
    FROM stored_index_values
)
SELECT date, index_value,
       CASE WHEN index_value IS NOT NULL THEN running END AS peak,
       CASE WHEN index_value IS NOT NULL AND running > 0 THEN (index_value / running - 1) * 100 END AS drawdown
FROM p
