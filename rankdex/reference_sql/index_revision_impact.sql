WITH latest_lookup AS (
    SELECT DISTINCT ON (ticker) ticker, fetched_at, http_status, info
    FROM quote_info
    ORDER BY ticker, fetched_at DESC
),
typed_lookup AS (
    SELECT *,
           CASE WHEN info IS NOT NULL AND json_valid(info) THEN json_type(info::JSON) END AS body_type,
           CASE WHEN info IS NOT NULL AND json_valid(info) AND json_type(info::JSON) = 'OBJECT'
                THEN json_type(info::JSON, '$.marketCap') END AS cap_type,
           CASE WHEN info IS NOT NULL AND json_valid(info) AND json_type(info::JSON) = 'OBJECT'
                      AND json_type(info::JSON, '$.marketCap') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN CAST(json_extract_string(info, '$.marketCap') AS DOUBLE) END AS cap
    FROM latest_lookup
),
quotes AS (
    SELECT ticker,
           coalesce(json_extract_string(info, '$.shortName'), '') AS name,
           coalesce(json_extract_string(info, '$.sector'), '') AS sector,
           CAST(trunc(cap) AS BIGINT) AS market_cap
    FROM typed_lookup
    WHERE http_status = 200 AND body_type = 'OBJECT' AND cap IS NOT NULL AND cap <> 0
),
first_current_bar AS (
    SELECT DISTINCT ON (ticker, date) ticker, date, close
    FROM daily_bars
    WHERE date >= DATE '2023-01-01' AND date < DATE '2025-01-01'
      AND ticker IN (SELECT ticker FROM quotes)
    ORDER BY ticker, date, fetched_at ASC
),
first_history AS (
    SELECT ticker, date, close FROM first_current_bar WHERE close IS NOT NULL AND NOT isnan(close)
),
first_last_close AS (
    SELECT ticker, max(date) AS last_date, arg_max(close, date) AS last_close FROM first_history GROUP BY ticker
),
first_shares AS (
    SELECT q.ticker, q.market_cap, l.last_close,
           CASE WHEN l.last_close = 0 THEN 0.0 ELSE q.market_cap / l.last_close END AS shares
    FROM quotes q JOIN first_last_close l USING (ticker)
),
first_panel AS (
    SELECT h.ticker, h.date, round_even(CAST(CAST(h.close AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS price,
           CAST(trunc(round_even(CAST(CAST(h.close AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE * s.shares) AS DOUBLE) AS market_cap
    FROM first_history h JOIN first_shares s USING (ticker)
),
first_members AS (
    SELECT * FROM (
        SELECT date, ticker, price,
               row_number() OVER (PARTITION BY date ORDER BY market_cap DESC NULLS LAST, ticker) AS rank
        FROM first_panel
        WHERE date >= DATE '2023-01-01' AND date <= DATE '2024-12-31'
    ) WHERE rank <= 100
),
first_levels AS (
    SELECT date,
           CASE WHEN count(price) > 0 THEN
               CAST((2 * sum(CAST(round(price * 100) AS BIGINT)) + count(price)) // (2 * count(price)) AS DOUBLE) / 100
           END AS index_value
    FROM first_members GROUP BY date
),
current_current_bar AS (
    SELECT DISTINCT ON (ticker, date) ticker, date, close
    FROM daily_bars
    WHERE date >= DATE '2023-01-01' AND date < DATE '2025-01-01'
      AND ticker IN (SELECT ticker FROM quotes)
    ORDER BY ticker, date, fetched_at DESC
),
current_history AS (
    SELECT ticker, date, close FROM current_current_bar WHERE close IS NOT NULL AND NOT isnan(close)
),
current_last_close AS (
    SELECT ticker, max(date) AS last_date, arg_max(close, date) AS last_close FROM current_history GROUP BY ticker
),
current_shares AS (
    SELECT q.ticker, q.market_cap, l.last_close,
           CASE WHEN l.last_close = 0 THEN 0.0 ELSE q.market_cap / l.last_close END AS shares
    FROM quotes q JOIN current_last_close l USING (ticker)
),
current_panel AS (
    SELECT h.ticker, h.date, round_even(CAST(CAST(h.close AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS price,
           CAST(trunc(round_even(CAST(CAST(h.close AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE * s.shares) AS DOUBLE) AS market_cap
    FROM current_history h JOIN current_shares s USING (ticker)
),
current_members AS (
    SELECT * FROM (
        SELECT date, ticker, price,
               row_number() OVER (PARTITION BY date ORDER BY market_cap DESC NULLS LAST, ticker) AS rank
        FROM current_panel
        WHERE date >= DATE '2023-01-01' AND date <= DATE '2024-12-31'
    ) WHERE rank <= 100
),
current_levels AS (
    SELECT date,
           CASE WHEN count(price) > 0 THEN
               CAST((2 * sum(CAST(round(price * 100) AS BIGINT)) + count(price)) // (2 * count(price)) AS DOUBLE) / 100
           END AS index_value
    FROM current_members GROUP BY date
),
flags AS (
    SELECT date, ticker, count(*) AS n FROM (SELECT date, ticker FROM first_members UNION ALL SELECT date, ticker FROM current_members) GROUP BY date, ticker
),
changed AS (SELECT date, count(*) FILTER (n = 1) AS members_changed FROM flags GROUP BY date)
SELECT date, f.index_value AS first_value, c.index_value AS current_value,
       round(CAST(CAST(c.index_value - f.index_value AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS revision, members_changed
FROM first_levels f FULL JOIN current_levels c USING (date) JOIN changed USING (date)
