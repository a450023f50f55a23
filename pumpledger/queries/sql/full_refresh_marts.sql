WITH states AS (
    SELECT 'stations' AS table_name, false AS is_new, * FROM stored_stations
    UNION ALL BY NAME SELECT 'stations' AS table_name, true AS is_new, * FROM station_dimension
    UNION ALL BY NAME SELECT 'periods' AS table_name, false AS is_new, * FROM stored_periods
    UNION ALL BY NAME SELECT 'periods' AS table_name, true AS is_new, * FROM price_periods),
variants AS (
    SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS earlier, count(*) FILTER (is_new) AS later
    FROM states GROUP BY ALL)
SELECT table_name, site_id, valid_from, sum(earlier)::BIGINT AS rows_before, sum(later)::BIGINT AS rows_after,
       CASE WHEN rows_before = 0 THEN 'added'
            WHEN rows_after = 0 THEN 'removed'
            WHEN rows_before = 1 AND count(*) = 1 THEN 'unchanged'
            ELSE 'replaced' END AS outcome,
       max(price_e10_pence) FILTER (later > 0) AS price_e10_pence, max(valid_to) FILTER (later > 0) AS valid_to,
       max(last_updated_at) FILTER (later > 0) AS last_updated_at
FROM variants
GROUP BY table_name, site_id, valid_from
