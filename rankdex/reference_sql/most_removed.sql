WITH pieces AS (
    SELECT date, unnest(string_split(removed, ',')) AS ticker FROM stored_changes WHERE coalesce(removed, '') <> ''
),
removal_counts AS (
    SELECT ticker, count(*) AS removals, min(date) AS first_removed FROM pieces WHERE ticker <> '' GROUP BY ticker
)
SELECT CAST(row_number() OVER (ORDER BY removals DESC, first_removed, ticker) AS INTEGER) AS rank, ticker, removals
FROM removal_counts ORDER BY removals DESC, first_removed, ticker LIMIT 3
