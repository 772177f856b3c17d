SELECT DISTINCT print_id, ticker, ts, price, size, venue, cond, received_at,
       CAST(ts AT TIME ZONE 'UTC' AS DATE) AS trade_date
FROM trade_prints
