WITH prints AS (SELECT DISTINCT ON (print_id) * FROM trade_prints ORDER BY print_id),
eligible AS (
    SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS trade_date FROM prints
    WHERE (cond IS NULL OR cond = 'CORR') AND price IS NOT NULL AND NOT isnan(price) AND price > 0
      AND epoch_us(received_at) - epoch_us(ts) <= 172800000000
)
SELECT ticker, trade_date AS date, arg_max(price, (ts, print_id)) AS close, sum(size) AS volume, count(*) AS prints
FROM eligible GROUP BY ticker, trade_date
