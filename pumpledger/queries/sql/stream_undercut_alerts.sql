WITH postcodes AS (
    SELECT site_id, translate(postcode, 'abcdefghijklmnopqrstuvwxyz ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS compact
    FROM stored_stations
    QUALIFY row_number() OVER (
        PARTITION BY site_id ORDER BY last_updated_at DESC NULLS FIRST, postcode DESC) = 1),
placed AS (
    SELECT *, left(compact, -3) AS district
    FROM stream_price_updates JOIN postcodes USING (site_id)
    WHERE length(compact) >= 5)
SELECT a.push_id, a.site_id, fuel, b.push_id AS rival_push_id, b.site_id AS rival_site_id, district,
       a.price, b.price AS rival_price, a.changed_at, b.changed_at AS rival_changed_at
FROM placed a JOIN placed b USING (district, fuel)
WHERE a.retailer <> b.retailer AND a.site_id <> b.site_id AND b.price < a.price
  AND b.changed_at > a.changed_at AND b.changed_at <= a.changed_at + INTERVAL 2 HOURS
