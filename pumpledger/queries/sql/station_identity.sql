WITH RECURSIVE clues AS (
    SELECT DISTINCT site_id, latitude, longitude,
           nullif(upper(regexp_replace(postcode, '[^A-Za-z0-9]', '', 'g')), '') || '/' ||
           nullif(upper(regexp_replace(address, '[^A-Za-z0-9]', '', 'g')), '') AS place
    FROM stage_prices WHERE site_id IS NOT NULL),
sites AS (SELECT site_id, count(DISTINCT place) > 5 AS is_placeholder FROM clues GROUP BY site_id),
trusted AS (SELECT * FROM clues JOIN sites USING (site_id) WHERE NOT is_placeholder),
links AS (
    SELECT a.site_id, b.site_id AS other_id FROM trusted a JOIN trusted b USING (place)
    UNION
    SELECT a.site_id, b.site_id FROM trusted a JOIN trusted b USING (latitude, longitude)
    WHERE NOT (latitude = 0 AND longitude = 0)),
reached AS (
    SELECT site_id, is_placeholder, site_id AS other_id FROM sites
    UNION
    SELECT r.site_id, r.is_placeholder, l.other_id FROM reached r JOIN links l ON l.site_id = r.other_id)
SELECT site_id, min(other_id) AS station_id, count(*) OVER (PARTITION BY min(other_id)) AS id_count,
       is_placeholder
FROM reached
GROUP BY site_id, is_placeholder
