WITH ranked AS (
    SELECT ticker, date, price, market_cap,
           row_number() OVER (PARTITION BY date ORDER BY market_cap DESC NULLS LAST, ticker) AS rank
    FROM stored_market_data
),
kth AS (SELECT date, market_cap AS kth_cap FROM ranked WHERE rank = 100)
SELECT r.date, r.ticker, CAST(r.rank AS INTEGER) AS rank, r.rank <= 100 AS in_index, r.market_cap,
       r.market_cap - k.kth_cap AS cap_gap
FROM ranked r LEFT JOIN kth k USING (date) WHERE r.rank > 90 AND r.rank <= 110
