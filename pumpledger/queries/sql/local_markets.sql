WITH RECURSIVE links AS (SELECT * FROM station_distances WHERE distance_m <= 2000),
reached AS (
    SELECT site_id, retailer_brand, other_id FROM links
    UNION
    SELECT r.site_id, r.retailer_brand, l.other_id FROM reached r JOIN links l ON l.site_id = r.other_id)
SELECT site_id, market_id, count(*) OVER (PARTITION BY market_id) AS market_sites,
       count(DISTINCT retailer_brand) OVER (PARTITION BY market_id) AS market_retailers,
       count(*) OVER (PARTITION BY market_id, retailer_brand) AS own_brand_sites
FROM (SELECT site_id, retailer_brand, min(other_id) AS market_id FROM reached GROUP BY ALL)
