SELECT 'index_performance' AS dataset, 'date' AS column_name, CAST(4 + coalesce(max(length(coalesce(strftime(date, '%Y-%m-%d'), 'None'))), 0) AS INTEGER) AS width FROM stored_index_values
UNION ALL SELECT 'index_performance' AS dataset, 'index_value' AS column_name, CAST(4 + coalesce(max(length(coalesce(CAST(index_value AS VARCHAR), 'None'))), 0) AS INTEGER) AS width FROM stored_index_values
UNION ALL SELECT 'index_performance' AS dataset, 'daily_return' AS column_name, CAST(4 + coalesce(max(length(coalesce(CAST(daily_return AS VARCHAR), 'None'))), 0) AS INTEGER) AS width FROM stored_index_values
UNION ALL SELECT 'index_performance' AS dataset, 'daily_change' AS column_name, CAST(4 + coalesce(max(length(coalesce(CAST(daily_change AS VARCHAR), 'None'))), 0) AS INTEGER) AS width FROM stored_index_values
UNION ALL SELECT 'index_performance' AS dataset, 'cumulative_return' AS column_name, CAST(4 + coalesce(max(length(coalesce(CAST(cumulative_return AS VARCHAR), 'None'))), 0) AS INTEGER) AS width FROM stored_index_values
UNION ALL SELECT 'daily_composition' AS dataset, 'date' AS column_name, CAST(4 + coalesce(max(length(coalesce(strftime(date, '%Y-%m-%d'), 'None'))), 0) AS INTEGER) AS width FROM stored_composition
UNION ALL SELECT 'daily_composition' AS dataset, 'ticker' AS column_name, CAST(4 + coalesce(max(length(coalesce(ticker, 'None'))), 0) AS INTEGER) AS width FROM stored_composition
UNION ALL SELECT 'daily_composition' AS dataset, 'weight' AS column_name, CAST(4 + coalesce(max(length(coalesce(CAST(weight AS VARCHAR), 'None'))), 0) AS INTEGER) AS width FROM stored_composition
UNION ALL SELECT 'composition_changes' AS dataset, 'date' AS column_name, CAST(4 + coalesce(max(length(coalesce(strftime(date, '%Y-%m-%d'), 'None'))), 0) AS INTEGER) AS width FROM stored_changes
UNION ALL SELECT 'composition_changes' AS dataset, 'added' AS column_name, CAST(4 + coalesce(max(length(coalesce(added, 'None'))), 0) AS INTEGER) AS width FROM stored_changes
UNION ALL SELECT 'composition_changes' AS dataset, 'removed' AS column_name, CAST(4 + coalesce(max(length(coalesce(removed, 'None'))), 0) AS INTEGER) AS width FROM stored_changes
