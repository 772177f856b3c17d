WITH ranked AS (
    SELECT ticker, date, price, market_cap,
           row_number() OVER (PARTITION BY date ORDER BY market_cap DESC NULLS LAST, ticker) AS rank
    FROM stored_market_data
),
cal AS (SELECT date, lag(date) OVER (ORDER BY date) AS prev FROM (SELECT DISTINCT date FROM stored_market_data))
SELECT r.ticker, r.date, CAST(r.rank AS INTEGER) AS rank, CAST(p.rank AS INTEGER) AS prev_rank,
       CAST(p.rank - r.rank AS INTEGER) AS rank_change
FROM ranked r JOIN cal USING (date) LEFT JOIN ranked p ON p.ticker = r.ticker AND p.date = cal.prev
