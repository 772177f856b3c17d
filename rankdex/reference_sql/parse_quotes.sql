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
)
SELECT * FROM quotes
