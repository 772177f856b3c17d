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
returns AS (SELECT date, daily_return FROM stored_index_values WHERE daily_return IS NOT NULL)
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
    (SELECT coalesce(round_even(avg((CASE WHEN added IS NULL OR added = '' THEN 0 ELSE length(added) - length(replace(added, ',', '')) + 1 END) + (CASE WHEN removed IS NULL OR removed = '' THEN 0 ELSE length(removed) - length(replace(removed, ',', '')) + 1 END)), 2), 0.0) FROM stored_changes) AS mean_daily_turnover
