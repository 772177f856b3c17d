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
current_bar AS (
    SELECT DISTINCT ON (ticker, date) ticker, date, close
    FROM daily_bars
    WHERE date >= DATE '2023-01-01' AND date < DATE '2025-01-01'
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
)
SELECT * FROM panel
