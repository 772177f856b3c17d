SELECT ticker, date, count(DISTINCT fetched_at) AS deliveries,
       count(DISTINCT CASE WHEN NOT isnan(close) THEN close END) AS distinct_closes,
       arg_min(close, fetched_at) AS first_close, arg_max(close, fetched_at) AS last_close
FROM daily_bars GROUP BY ticker, date
HAVING count(DISTINCT CASE WHEN NOT isnan(close) THEN close END) >= 2
