SELECT 'index_performance' AS dataset, count(*) AS rows_written FROM stored_index_values
UNION ALL SELECT 'daily_composition', count(*) FROM stored_composition
UNION ALL SELECT 'composition_changes', count(*) FROM stored_changes
UNION ALL SELECT 'summary_metrics',
    CASE WHEN EXISTS (SELECT 1 FROM stored_index_values WHERE daily_return IS NOT NULL) THEN 12 ELSE 8 END
