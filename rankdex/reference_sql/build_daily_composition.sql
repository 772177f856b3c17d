WITH ranked AS (
    SELECT ticker, date, price, market_cap,
           row_number() OVER (PARTITION BY date ORDER BY market_cap DESC NULLS LAST, ticker) AS rank
    FROM stored_market_data
)
SELECT date, ticker, 0.01 AS weight FROM ranked WHERE rank <= 100
