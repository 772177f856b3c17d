WITH latest_lookup AS (
    SELECT DISTINCT ON (ticker) ticker, fetched_at, http_status, info
    FROM quote_info
    ORDER BY ticker, fetched_at DESC
),
typed_lookup AS (
    SELECT *,
           CASE WHEN info IS NOT NULL AND json_valid(info) THEN json_type(info::JSON) END AS body_type,
           CASE WHEN info IS NOT NULL AND json_valid(info) AND json_type(info::JSON) = 'OBJECT'
                THEN json_type(info::JSON, '$.marketCap') END AS cap_type,
           CASE WHEN info IS NOT NULL AND json_valid(info) AND json_type(info::JSON) = 'OBJECT'
                      AND json_type(info::JSON, '$.marketCap') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN CAST(json_extract_string(info, '$.marketCap') AS DOUBLE) END AS cap
    FROM latest_lookup
),
quotes AS (
    SELECT ticker,
           coalesce(json_extract_string(info, '$.shortName'), '') AS name,
           coalesce(json_extract_string(info, '$.sector'), '') AS sector,
           CAST(trunc(cap) AS BIGINT) AS market_cap
    FROM typed_lookup
    WHERE http_status = 200 AND body_type = 'OBJECT' AND cap IS NOT NULL AND cap <> 0
),
ends AS (SELECT strftime(date, '%Y-%m') AS month, max(date) AS stop FROM stored_market_data GROUP BY 1),
months AS (SELECT month, stop, lag(stop) OVER (ORDER BY month) AS start FROM ends),
top AS (
    SELECT ticker, date FROM stored_market_data
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY market_cap DESC NULLS LAST, ticker) <= 100
),
held AS (
    SELECT m.month, lower(trim(coalesce(q.sector, ''))) AS sector, a.market_cap AS cap, b.price / a.price - 1 AS move,
           CASE WHEN t.ticker IS NOT NULL THEN 1.0 ELSE 0.0 END AS chosen
    FROM months m JOIN stored_market_data a ON a.date = m.start JOIN stored_market_data b ON b.date = m.stop AND b.ticker = a.ticker
    LEFT JOIN top t ON t.ticker = a.ticker AND t.date = a.date LEFT JOIN quotes q ON q.ticker = a.ticker
    WHERE a.price > 0 AND b.price > 0 AND a.market_cap > 0 AND NOT isnan(a.price) AND NOT isnan(b.price) AND NOT isnan(a.market_cap)
),
whole AS (SELECT month, sum(cap) AS cap, sum(cap * move) / sum(cap) AS market, sum(chosen) AS chosen FROM held GROUP BY month),
parts AS (
    SELECT month, sector, sum(cap) AS cap, sum(cap * move) / sum(cap) AS market, sum(chosen) AS chosen, sum(chosen * move) / nullif(sum(chosen), 0) AS own
    FROM held GROUP BY month, sector
)
SELECT month, sector, round(coalesce(p.chosen / nullif(w.chosen, 0), 0), 6) AS index_weight, round(p.cap / w.cap, 6) AS market_weight,
       round(100 * (coalesce(p.chosen / nullif(w.chosen, 0), 0) - p.cap / w.cap) * (p.market - w.market), 6) AS allocation,
       round(100 * coalesce(p.chosen / nullif(w.chosen, 0) * (p.own - p.market), 0), 6) AS selection
FROM parts p JOIN whole w USING (month)
