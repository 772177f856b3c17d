WITH latest AS (
    SELECT DISTINCT ON (split_part(url, '?', 1)) page_id, split_part(url, '?', 1) AS page, html
    FROM listing_pages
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
           list_position(
               list_transform(
                   regexp_extract_all(list_filter(rs, lambda r: regexp_matches(r, '(?i)<th\b'))[1], '(?is)<th\b[^>]*>(.*?)</th\s*>', 1),
                   lambda c: regexp_replace(regexp_replace(c, '<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g')),
               'Date added') AS added_col,
           list_filter(rs, lambda r: regexp_matches(r, '(?i)<td\b')) AS data_rows
    FROM split
),
cells AS (
    SELECT regexp_extract_all(data_rows[pos], '(?is)<td\b[^>]*>(.*?)</td\s*>', 1)[col] AS raw,
           CASE WHEN added_col > 0 THEN regexp_extract_all(data_rows[pos], '(?is)<td\b[^>]*>(.*?)</td\s*>', 1)[added_col] END AS added
    FROM (SELECT *, generate_subscripts(data_rows, 1) AS pos FROM shaped WHERE col > 0)
),
decoded AS (
    SELECT regexp_replace(
               replace(replace(replace(replace(replace(regexp_replace(raw, '<[^>]*>', '', 'g'),
                   '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'),
               '^\s+|\s+$', '', 'g') AS ticker,
           try_cast(regexp_extract(regexp_replace(added, '<[^>]*>', '', 'g'), '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1) AS DATE) AS added
    FROM cells
),
listed AS (SELECT ticker, min(added) AS listed_on FROM decoded WHERE ticker <> '' GROUP BY ticker),
latest_lookup AS (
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
full_current_bar AS (
    SELECT DISTINCT ON (ticker, date) ticker, date, close
    FROM daily_bars
    WHERE date >= DATE '2023-01-01' AND date < DATE '2025-01-01'
      AND ticker IN (SELECT ticker FROM quotes)
    ORDER BY ticker, date, fetched_at DESC
),
full_history AS (
    SELECT ticker, date, close FROM full_current_bar WHERE close IS NOT NULL AND NOT isnan(close)
),
full_last_close AS (
    SELECT ticker, max(date) AS last_date, arg_max(close, date) AS last_close FROM full_history GROUP BY ticker
),
full_shares AS (
    SELECT q.ticker, q.market_cap, l.last_close,
           CASE WHEN l.last_close = 0 THEN 0.0 ELSE q.market_cap / l.last_close END AS shares
    FROM quotes q JOIN full_last_close l USING (ticker)
),
full_panel AS (
    SELECT h.ticker, h.date, round_even(CAST(CAST(h.close AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS price,
           CAST(trunc(round_even(CAST(CAST(h.close AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE * s.shares) AS DOUBLE) AS market_cap
    FROM full_history h JOIN full_shares s USING (ticker) SEMI JOIN listed USING (ticker)
),
full_members AS (
    SELECT * FROM (
        SELECT date, ticker, price,
               row_number() OVER (PARTITION BY date ORDER BY market_cap DESC NULLS LAST, ticker) AS rank
        FROM full_panel
        WHERE date >= DATE '2023-01-01' AND date <= DATE '2024-12-31'
    ) WHERE rank <= 100
),
full_levels AS (
    SELECT date,
           CASE WHEN count(price) > 0 THEN
               CAST((2 * sum(CAST(round(price * 100) AS BIGINT)) + count(price)) // (2 * count(price)) AS DOUBLE) / 100
           END AS index_value
    FROM full_members GROUP BY date
),
dated_members AS (
    SELECT * FROM (
        SELECT date, ticker, price,
               row_number() OVER (PARTITION BY date ORDER BY market_cap DESC NULLS LAST, ticker) AS rank
        FROM full_panel JOIN listed USING (ticker)
        WHERE (listed_on IS NULL OR date >= listed_on) AND date >= DATE '2023-01-01' AND date <= DATE '2024-12-31'
    ) WHERE rank <= 100
),
dated_levels AS (
    SELECT date,
           CASE WHEN count(price) > 0 THEN
               CAST((2 * sum(CAST(round(price * 100) AS BIGINT)) + count(price)) // (2 * count(price)) AS DOUBLE) / 100
           END AS index_value
    FROM dated_members GROUP BY date
),
full_series AS (SELECT date, index_value AS full_value,
       round(CAST(CAST((index_value / nullif(first_value(index_value) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) - 1) * 100 AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS full_return FROM full_levels),
dated_series AS (SELECT date, index_value AS dated_value,
       round(CAST(CAST((index_value / nullif(first_value(index_value) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) - 1) * 100 AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS dated_return FROM dated_levels),
early AS (SELECT m.date, count(*) FILTER (l.listed_on > m.date) AS not_yet_listed FROM full_members m JOIN listed l USING (ticker) GROUP BY m.date)
SELECT date, full_value, dated_value, full_return, dated_return, not_yet_listed
FROM full_series LEFT JOIN dated_series USING (date) JOIN early USING (date)
