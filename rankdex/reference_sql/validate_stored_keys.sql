SELECT *, null_keys = 0 AND duplicate_keys = 0 AS ok FROM (
SELECT 'stored_stocks' AS table_name, coalesce(sum(n), 0) AS row_count,
       coalesce(sum(CASE WHEN ticker IS NULL THEN n END), 0) AS null_keys,
       count(*) FILTER (WHERE NOT (ticker IS NULL) AND n > 1) AS duplicate_keys
FROM (SELECT ticker, count(*) AS n FROM stored_stocks GROUP BY ticker)
UNION ALL
SELECT 'stored_market_data' AS table_name, coalesce(sum(n), 0) AS row_count,
       coalesce(sum(CASE WHEN ticker IS NULL OR date IS NULL THEN n END), 0) AS null_keys,
       count(*) FILTER (WHERE NOT (ticker IS NULL OR date IS NULL) AND n > 1) AS duplicate_keys
FROM (SELECT ticker, date, count(*) AS n FROM stored_market_data GROUP BY ticker, date)
UNION ALL
SELECT 'stored_index_values' AS table_name, coalesce(sum(n), 0) AS row_count,
       coalesce(sum(CASE WHEN date IS NULL THEN n END), 0) AS null_keys,
       count(*) FILTER (WHERE NOT (date IS NULL) AND n > 1) AS duplicate_keys
FROM (SELECT date, count(*) AS n FROM stored_index_values GROUP BY date)
UNION ALL
SELECT 'stored_composition' AS table_name, coalesce(sum(n), 0) AS row_count,
       coalesce(sum(CASE WHEN date IS NULL OR ticker IS NULL THEN n END), 0) AS null_keys,
       count(*) FILTER (WHERE NOT (date IS NULL OR ticker IS NULL) AND n > 1) AS duplicate_keys
FROM (SELECT date, ticker, count(*) AS n FROM stored_composition GROUP BY date, ticker)
UNION ALL
SELECT 'stored_changes' AS table_name, coalesce(sum(n), 0) AS row_count,
       coalesce(sum(CASE WHEN date IS NULL THEN n END), 0) AS null_keys,
       count(*) FILTER (WHERE NOT (date IS NULL) AND n > 1) AS duplicate_keys
FROM (SELECT date, count(*) AS n FROM stored_changes GROUP BY date)
)
