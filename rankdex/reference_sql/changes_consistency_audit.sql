WITH comp AS (SELECT DISTINCT date, ticker FROM stored_composition),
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
SELECT coalesce(s.date, c.date) AS date,
       CASE WHEN s.date IS NULL THEN 'missing_stored' WHEN c.date IS NULL THEN 'missing_computed' ELSE 'different' END AS status,
       s.added AS stored_added, s.removed AS stored_removed, c.added AS computed_added, c.removed AS computed_removed
FROM stored_changes s FULL OUTER JOIN computed c ON s.date = c.date
WHERE s.date IS NULL OR c.date IS NULL OR coalesce(s.added, '') <> c.added OR coalesce(s.removed, '') <> c.removed
