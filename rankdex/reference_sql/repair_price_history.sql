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
cal AS (SELECT DISTINCT date FROM history),
spans AS (SELECT ticker, min(date) AS lo, max(date) AS hi FROM history GROUP BY ticker),
raw AS (SELECT ticker, date, count(*) AS n FROM daily_bars GROUP BY ticker, date),
holes AS (
    SELECT s.ticker, cal.date
    FROM spans s JOIN cal ON cal.date BETWEEN s.lo AND s.hi
    LEFT JOIN history h ON h.ticker = s.ticker AND h.date = cal.date
    WHERE h.ticker IS NULL
),
spelt AS (
    SELECT ticker, translate(regexp_replace(ticker, '^\s+|\s+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS spelling
    FROM quotes
),
clear AS (SELECT spelling, min(ticker) AS meant FROM spelt GROUP BY spelling HAVING count(*) = 1),
strays AS (
    SELECT DISTINCT ON (c.meant, b.date) c.meant AS ticker, b.date, b.close
    FROM daily_bars b
    JOIN clear c ON c.spelling = translate(regexp_replace(b.ticker, '^\s+|\s+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    WHERE b.ticker NOT IN (SELECT ticker FROM quotes)
    ORDER BY c.meant, b.date, b.fetched_at DESC, b.ticker
),
printed AS (
    SELECT ticker, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, arg_max(price, (ts, print_id)) AS close
    FROM trade_prints
    WHERE (cond IS NULL OR cond = 'CORR') AND price IS NOT NULL AND NOT isnan(price) AND price > 0
      AND epoch_us(received_at) - epoch_us(ts) <= 172800000000
    GROUP BY ALL
)
SELECT h.ticker, h.date, CASE WHEN s.close IS NOT NULL THEN 'relabelled' ELSE 'prints' END AS source, coalesce(s.close, p.close) AS close
FROM holes h
LEFT JOIN strays s ON s.ticker = h.ticker AND s.date = h.date AND s.close > 0 AND NOT isnan(s.close)
LEFT JOIN printed p ON p.ticker = h.ticker AND p.date = h.date
WHERE coalesce(s.close, p.close) IS NOT NULL
