WITH placed AS (
    SELECT *, CASE WHEN length(compact) >= 5 THEN left(compact, -3) END AS district
    FROM (SELECT *, translate(postcode, 'abcdefghijklmnopqrstuvwxyz ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS compact
          FROM station_dimension WHERE site_id IS NOT NULL)),
readings AS (
    SELECT *, abs(north) <= 90 AND abs(east) <= 180 AND (north <> 0 OR east <> 0) AS possible
    FROM (SELECT *, unnest([false, true]) AS swapped, unnest([latitude, longitude]) AS north,
                 unnest([longitude, latitude]) AS east
          FROM placed)),
centres AS (
    SELECT district, (floor(north * 8) + 0.5) / 8 AS mid_north, (floor(east * 8) + 0.5) / 8 AS mid_east
    FROM readings WHERE possible AND NOT swapped
    GROUP BY district, mid_north, mid_east HAVING count(*) > 1
    QUALIFY row_number() OVER (PARTITION BY district ORDER BY count(*) DESC, mid_north DESC, mid_east DESC) = 1),
judged AS (
    SELECT *, possible AND cos(100000 / 6371000) <= sin(radians(north)) * sin(radians(mid_north))
                  + cos(radians(north)) * cos(radians(mid_north)) * cos(radians(east - mid_east)) AS fits
    FROM readings LEFT JOIN centres USING (district))
SELECT site_id, given.retailer_brand, given.district, given.latitude, given.longitude,
       CASE WHEN given.north IS NULL OR given.east IS NULL THEN 'missing'
            WHEN other.fits AND NOT given.fits THEN 'swapped'
            WHEN NOT given.possible THEN 'impossible'
            WHEN NOT given.fits THEN 'far_from_district' END AS fault
FROM judged given JOIN judged other USING (site_id)
WHERE other.swapped AND NOT given.swapped AND fault IS NOT NULL
