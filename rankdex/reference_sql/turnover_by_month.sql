SELECT strftime(date, '%Y-%m') AS month, count(*) AS change_rows,
       count(*) FILTER (WHERE coalesce(added, '') <> '' OR coalesce(removed, '') <> '') AS change_days,
       sum(CASE WHEN added IS NULL OR added = '' THEN 0 ELSE length(added) - length(replace(added, ',', '')) + 1 END) AS added, sum(CASE WHEN removed IS NULL OR removed = '' THEN 0 ELSE length(removed) - length(replace(removed, ',', '')) + 1 END) AS removed
FROM stored_changes GROUP BY 1
