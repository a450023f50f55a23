WITH observations AS (
    SELECT site_id, fuel, price, (extraction_date + INTERVAL 9 HOUR) AT TIME ZONE 'UTC' AS seen_at,
           'snapshot' AS source, NULL AS push_id
    FROM fuel_quotes
    UNION ALL
    SELECT site_id, fuel, price, changed_at, 'push', push_id FROM stream_price_updates),
kept AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY site_id, fuel, seen_at ORDER BY source = 'snapshot' DESC, push_id DESC) = 1),
compared AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY site_id, fuel ORDER BY seen_at) AS moved FROM kept),
runs AS (
    SELECT *, max(seen_at) FILTER (moved) OVER (PARTITION BY site_id, fuel ORDER BY seen_at) AS valid_from FROM compared)
SELECT site_id, fuel, valid_from, lead(valid_from) OVER (PARTITION BY site_id, fuel ORDER BY valid_from) AS valid_to,
       price, arg_min(source, seen_at) AS source,
       count(*) FILTER (source = 'snapshot') AS snapshot_count, count(*) FILTER (source = 'push') AS push_count
FROM runs
GROUP BY site_id, fuel, valid_from, price
