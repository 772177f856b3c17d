WITH tables AS (
    SELECT page_id, regexp_extract(html, '(?is)<table\b.*?</table\s*>', 0) AS tbl FROM listing_pages
),
split AS (
    SELECT page_id, regexp_extract_all(tbl, '(?is)<tr\b.*?</tr\s*>', 0) AS rs FROM tables
),
shaped AS (
    SELECT page_id,
           list_position(
               list_transform(
                   regexp_extract_all(list_filter(rs, lambda r: regexp_matches(r, '(?i)<th\b'))[1], '(?is)<th\b[^>]*>(.*?)</th\s*>', 1),
                   lambda c: regexp_replace(regexp_replace(c, '<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g')),
               'Symbol') AS col,
           list_filter(rs, lambda r: regexp_matches(r, '(?i)<td\b')) AS data_rows
    FROM split
),
cells AS (
    SELECT page_id, pos,
           regexp_extract_all(data_rows[pos], '(?is)<td\b[^>]*>(.*?)</td\s*>', 1)[col] AS raw
    FROM (SELECT *, generate_subscripts(data_rows, 1) AS pos FROM shaped WHERE col > 0)
),
decoded AS (
    SELECT page_id, pos,
           regexp_replace(
               replace(replace(replace(replace(replace(regexp_replace(raw, '<[^>]*>', '', 'g'),
                   '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'),
               '^\s+|\s+$', '', 'g') AS text
    FROM cells
)
SELECT page_id, CAST(pos AS INTEGER) AS position, CASE WHEN text = '' THEN NULL ELSE text END AS ticker FROM decoded
