WITH messages AS (
    SELECT push_id, retailer, received_at,
           document -> [k FOR k IN json_keys(document) IF lower(k) = 'stations'][1] AS stations,
           try_strptime(regexp_extract(document ->> '$.last_updated', '^\d\d/\d\d/\d{4} \d\d:\d\d:\d\d$'),
                        '%d/%m/%Y %H:%M:%S') AS stated
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM feed_pushes)),
prices AS (
    SELECT *, entry ->> '$.site_id' AS site_id,
           try_cast(trim(entry ->> ('$.prices.' || fuel)) AS DECIMAL(10, 3)) AS pence
    FROM (SELECT *, unnest(json_extract(stations, '$[*]')) AS entry FROM messages),
         (VALUES ('E10'), ('B7'), ('E5'), ('SDV')) fuels(fuel))
SELECT push_id, site_id, fuel, retailer, max(pence) AS price, timezone('UTC', stated) AS changed_at, received_at
FROM prices
WHERE stated IS NOT NULL AND site_id IS NOT NULL AND pence BETWEEN 100 AND 300
GROUP BY ALL
