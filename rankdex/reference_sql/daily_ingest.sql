WITH latest AS (
    SELECT DISTINCT ON (split_part(url, '?', 1)) page_id, split_part(url, '?', 1) AS page, html
    FROM listing_pages
    WHERE fetched_at < TIMESTAMPTZ '2024-11-15 00:00:00+00'
    ORDER BY split_part(url, '?', 1), fetched_at DESC, page_id DESC
),
tables AS (
    SELECT page_id, page, regexp_extract(html, '(?is)<table\b.*?</table\s*>', 0) AS tbl FROM latest
),
split AS (
    SELECT page_id, page, regexp_extract_all(tbl, '(?is)<tr\b.*?</tr\s*>', 0) AS rs FROM tables
),
shaped AS (
    SELECT page_id, page,
           list_position(
               list_transform(
                   regexp_extract_all(list_filter(rs, lambda r: regexp_matches(r, '(?i)<th\b'))[1], '(?is)<th\b[^>]*>(.*?)</th\s*>', 1),
                   lambda c: regexp_replace(regexp_replace(c, '<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g')),
               'Symbol') AS col,
           list_filter(rs, lambda r: regexp_matches(r, '(?i)<td\b')) AS data_rows
    FROM split
),
cells AS (
    SELECT page, regexp_extract_all(data_rows[pos], '(?is)<td\b[^>]*>(.*?)</td\s*>', 1)[col] AS raw
    FROM (SELECT *, generate_subscripts(data_rows, 1) AS pos FROM shaped WHERE col > 0)
),
decoded AS (
    SELECT page,
           regexp_replace(
               replace(replace(replace(replace(replace(regexp_replace(raw, '<[^>]*>', '', 'g'),
                   '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'),
               '^\s+|\s+$', '', 'g') AS ticker
    FROM cells
),
universe AS (SELECT DISTINCT ticker FROM decoded WHERE ticker IS NOT NULL AND ticker <> ''),
latest_lookup AS (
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
      AND ticker IN (SELECT ticker FROM universe)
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
)
SELECT * FROM stored_market_data s
WHERE NOT EXISTS (SELECT 1 FROM panel p WHERE p.ticker = s.ticker AND p.date = s.date)
UNION ALL SELECT * FROM panel
