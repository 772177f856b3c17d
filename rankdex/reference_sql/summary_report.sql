WITH pieces AS (
    SELECT date, unnest(string_split(removed, ',')) AS ticker FROM stored_changes WHERE coalesce(removed, '') <> ''
),
removal_counts AS (
    SELECT ticker, count(*) AS removals, min(date) AS first_removed FROM pieces WHERE ticker <> '' GROUP BY ticker
),
top_removed AS (
    SELECT ticker, removals, row_number() OVER (ORDER BY removals DESC, first_removed, ticker) AS rank
    FROM removal_counts
),
stable AS (
    SELECT ticker FROM stored_composition GROUP BY ticker
    HAVING count(*) = (SELECT count(DISTINCT date) FROM stored_composition)
    ORDER BY ticker LIMIT 5
),
returns AS (SELECT date, daily_return FROM stored_index_values WHERE daily_return IS NOT NULL),
figures AS (
SELECT
    (SELECT count(*) FROM stored_index_values) AS trading_days,
    (SELECT count(*) FILTER (WHERE coalesce(added, '') <> '' OR coalesce(removed, '') <> '') FROM stored_changes) AS change_days,
    (SELECT coalesce(round_even(arg_max(cumulative_return, date), 2), 0.0) FROM stored_index_values) AS total_return,
    (SELECT round_even(avg(CAST(daily_return AS DECIMAL(18, 2))), 2)::DOUBLE FROM returns) AS mean_daily_return,
    (SELECT round_even(stddev_pop(daily_return), 2) FROM returns) AS volatility,
    (SELECT date FROM returns ORDER BY daily_return DESC, date LIMIT 1) AS best_day,
    (SELECT round_even(daily_return, 2) FROM returns ORDER BY daily_return DESC, date LIMIT 1) AS best_return,
    (SELECT date FROM returns ORDER BY daily_return, date LIMIT 1) AS worst_day,
    (SELECT round_even(daily_return, 2) FROM returns ORDER BY daily_return, date LIMIT 1) AS worst_return,
    (SELECT string_agg(ticker, ', ' ORDER BY ticker) FROM stable) AS stable_members,
    (SELECT string_agg(ticker || '(' || removals || ')', ', ' ORDER BY rank) FROM top_removed WHERE rank <= 3) AS most_removed,
    (SELECT coalesce(round_even(avg((CASE WHEN added IS NULL OR added = '' THEN 0 ELSE length(added) - length(replace(added, ',', '')) + 1 END) + (CASE WHEN removed IS NULL OR removed = '' THEN 0 ELSE length(removed) - length(replace(removed, ',', '')) + 1 END)), 2), 0.0) FROM stored_changes) AS mean_daily_turnover,
    (SELECT count(*) FROM stored_changes) AS change_rows
),
entries AS (
    SELECT 1 AS slot, 'Total Trading Days' AS metric, CAST(trading_days AS VARCHAR) AS value FROM figures
    UNION ALL SELECT 2, 'Total Composition Changes', CAST(change_days AS VARCHAR) FROM figures
    UNION ALL SELECT 3, 'Total Return (%)', regexp_replace(CAST(CAST(total_return AS DECIMAL(38, 2)) AS VARCHAR), '(\.[0-9]*?)0+$', '\1') || CASE WHEN regexp_matches(CAST(CAST(total_return AS DECIMAL(38, 2)) AS VARCHAR), '\.0+$') THEN '0' ELSE '' END || '%' FROM figures
    UNION ALL SELECT 4, 'Average Daily Return (%)',
        CASE WHEN mean_daily_return IS NULL OR mean_daily_return = 0 THEN '0%' ELSE regexp_replace(CAST(CAST(mean_daily_return AS DECIMAL(38, 2)) AS VARCHAR), '(\.[0-9]*?)0+$', '\1') || CASE WHEN regexp_matches(CAST(CAST(mean_daily_return AS DECIMAL(38, 2)) AS VARCHAR), '\.0+$') THEN '0' ELSE '' END || '%' END FROM figures
    UNION ALL SELECT 5, 'Volatility (%)',
        CASE WHEN volatility IS NULL OR volatility = 0 THEN '0%' ELSE regexp_replace(CAST(CAST(volatility AS DECIMAL(38, 2)) AS VARCHAR), '(\.[0-9]*?)0+$', '\1') || CASE WHEN regexp_matches(CAST(CAST(volatility AS DECIMAL(38, 2)) AS VARCHAR), '\.0+$') THEN '0' ELSE '' END || '%' END FROM figures
    UNION ALL SELECT 6, 'Best Day', strftime(best_day, '%Y-%m-%d') FROM figures WHERE best_day IS NOT NULL
    UNION ALL SELECT 7, 'Best Daily Return (%)', regexp_replace(CAST(CAST(best_return AS DECIMAL(38, 2)) AS VARCHAR), '(\.[0-9]*?)0+$', '\1') || CASE WHEN regexp_matches(CAST(CAST(best_return AS DECIMAL(38, 2)) AS VARCHAR), '\.0+$') THEN '0' ELSE '' END || '%' FROM figures WHERE best_day IS NOT NULL
    UNION ALL SELECT 8, 'Worst Day', strftime(worst_day, '%Y-%m-%d') FROM figures WHERE worst_day IS NOT NULL
    UNION ALL SELECT 9, 'Worst Daily Return (%)', regexp_replace(CAST(CAST(worst_return AS DECIMAL(38, 2)) AS VARCHAR), '(\.[0-9]*?)0+$', '\1') || CASE WHEN regexp_matches(CAST(CAST(worst_return AS DECIMAL(38, 2)) AS VARCHAR), '\.0+$') THEN '0' ELSE '' END || '%' FROM figures WHERE worst_day IS NOT NULL
    UNION ALL SELECT 10, 'Most Stable Stocks (100% presence)', coalesce(stable_members, 'None') FROM figures
    UNION ALL SELECT 11, 'Most Frequently Removed Stocks', coalesce(most_removed, 'None') FROM figures
    UNION ALL SELECT 12, 'Avg # of Daily Ticker Changes',
        CASE WHEN change_rows = 0 THEN '0' ELSE CAST(mean_daily_turnover AS VARCHAR) END FROM figures
)
SELECT CAST(row_number() OVER (ORDER BY slot) AS INTEGER) AS position, metric, value FROM entries
