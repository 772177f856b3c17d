WITH f AS (SELECT ticker, date, min(fetched_at) AS first_fetched_at FROM daily_bars GROUP BY ticker, date)
SELECT ticker, date, first_fetched_at,
       CAST(floor((epoch_us(first_fetched_at) - epoch_us(CAST(date AS TIMESTAMP) AT TIME ZONE 'UTC')) / 3600000000) AS BIGINT) AS lag_hours
FROM f WHERE epoch_us(first_fetched_at) - epoch_us(CAST(date AS TIMESTAMP) AT TIME ZONE 'UTC') > 3 * 86400000000
