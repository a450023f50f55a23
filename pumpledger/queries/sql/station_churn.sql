WITH deliveries AS (
    SELECT retailer_brand, extraction_date, list(DISTINCT site_id) AS sites,
           count(DISTINCT site_id) FILTER (extraction_date = first_listed) AS new_sites
    FROM (SELECT *, min(extraction_date) OVER (PARTITION BY retailer_brand, site_id) AS first_listed
          FROM stage_prices WHERE site_id IS NOT NULL AND extraction_date IS NOT NULL)
    GROUP BY ALL),
compared AS (
    SELECT *, lag(extraction_date) OVER retailer AS previous_date, lag(sites, 1, []) OVER retailer AS before
    FROM deliveries
    WINDOW retailer AS (PARTITION BY retailer_brand ORDER BY extraction_date))
SELECT retailer_brand, extraction_date, previous_date, len(sites) AS site_count, new_sites,
       len(sites) - len(list_intersect(sites, before)) - new_sites AS returned_sites,
       len(before) - len(list_intersect(sites, before)) AS dropped_sites
FROM compared
