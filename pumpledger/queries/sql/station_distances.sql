-- Every ordered pair of located stations, each with itself too, and the metres between them.
WITH located AS (
    SELECT site_id, retailer_brand, radians(latitude) AS north, radians(longitude) AS east
    FROM station_dimension
    WHERE site_id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
      AND NOT (latitude = 0 AND longitude = 0))
SELECT a.site_id, a.retailer_brand, b.site_id AS other_id, b.retailer_brand AS other_brand,
       round(2 * 6371000 * asin(least(1, sqrt(
           sin((b.north - a.north) / 2) ** 2 + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ** 2
       ))))::BIGINT AS distance_m
FROM located a, located b
