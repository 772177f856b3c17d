SELECT coalesce(round_even(avg((CASE WHEN added IS NULL OR added = '' THEN 0 ELSE length(added) - length(replace(added, ',', '')) + 1 END) + (CASE WHEN removed IS NULL OR removed = '' THEN 0 ELSE length(removed) - length(replace(removed, ',', '')) + 1 END)), 2), 0.0) AS mean_daily_turnover, count(*) AS change_rows
FROM stored_changes
