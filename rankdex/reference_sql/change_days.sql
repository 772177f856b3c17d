SELECT count(*) FILTER (WHERE coalesce(added, '') <> '' OR coalesce(removed, '') <> '') AS change_days,
       count(*) FILTER (WHERE coalesce(removed, '') <> '') AS removal_days
FROM stored_changes
