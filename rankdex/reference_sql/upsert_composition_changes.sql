WITH latest_lookup AS (
    SELECT DISTINCT ON (ticker) ticker, fetched_at, http_status, info
    FROM quote_info
    WHERE fetched_at < TIMESTAMPTZ '2024-11-15 00:00:00+00'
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
current_bar AS (
    SELECT DISTINCT ON (ticker, date) ticker, date, close
    FROM daily_bars
    WHERE date >= DATE '2024-10-16' AND date < DATE '2024-11-15'
      AND ticker IN (SELECT ticker FROM quotes)
    ORDER BY ticker, date, fetched_at DESC
),
history AS (
    SELECT ticker, date, close FROM current_bar WHERE close IS NOT NULL AND NOT isnan(close)
),
last_close AS (
    SELECT ticker, max(date) AS last_date, arg_max(close, date) AS last_close FROM history GROUP BY ticker
),
shares AS (
    SELECT q.ticker, q.market_cap, l.last_close,
           CASE WHEN l.last_close = 0 THEN 0.0 ELSE q.market_cap / l.last_close END AS shares
    FROM quotes q JOIN last_close l USING (ticker)
),
panel AS (
    SELECT h.ticker, h.date, round_even(CAST(CAST(h.close AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS price,
           CAST(trunc(round_even(CAST(CAST(h.close AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE * s.shares) AS DOUBLE) AS market_cap
    FROM history h JOIN shares s USING (ticker)
),
merged AS (
    SELECT * FROM stored_market_data s
    WHERE NOT EXISTS (SELECT 1 FROM panel p WHERE p.ticker = s.ticker AND p.date = s.date)
    UNION ALL SELECT * FROM panel
),
ranked_members AS (
    SELECT date, ticker, 0.01 AS weight FROM (
        SELECT date, ticker,
               row_number() OVER (PARTITION BY date ORDER BY market_cap DESC NULLS LAST, ticker) AS rank
        FROM merged
    ) WHERE rank <= 100
),
merged_composition AS (
    SELECT * FROM stored_composition s
    WHERE NOT EXISTS (SELECT 1 FROM ranked_members r WHERE r.date = s.date AND r.ticker = s.ticker)
    UNION ALL SELECT * FROM ranked_members
),
comp AS (SELECT DISTINCT date, ticker FROM merged_composition),
cal AS (SELECT date, lag(date) OVER (ORDER BY date) AS prev FROM (SELECT DISTINCT date FROM comp)),
computed AS (
    SELECT cal.date,
           coalesce((SELECT string_agg(c.ticker, ',' ORDER BY c.ticker) FROM comp c
                     WHERE c.date = cal.date
                       AND NOT EXISTS (SELECT 1 FROM comp p WHERE p.date = cal.prev AND p.ticker = c.ticker)), '') AS added,
           coalesce((SELECT string_agg(p.ticker, ',' ORDER BY p.ticker) FROM comp p
                     WHERE p.date = cal.prev
                       AND NOT EXISTS (SELECT 1 FROM comp c WHERE c.date = cal.date AND c.ticker = p.ticker)), '') AS removed
    FROM cal WHERE cal.prev IS NOT NULL
)
SELECT * FROM stored_changes s WHERE s.date NOT IN (SELECT date FROM computed)
UNION ALL SELECT * FROM computed
