-- The true counts that the sketches of active stations estimate.
WITH listings AS (
    SELECT retailer_brand, extraction_date, site_id, count(*) AS n
    FROM stage_prices
    WHERE site_id IS NOT NULL AND extraction_date IS NOT NULL
    GROUP BY extraction_date, site_id, ROLLUP (retailer_brand))
SELECT d.retailer_brand, d.extraction_date, sum(n)::BIGINT AS row_count, count(DISTINCT site_id) AS active_sites
FROM (SELECT DISTINCT retailer_brand, extraction_date FROM listings) d
JOIN listings l ON l.retailer_brand IS NOT DISTINCT FROM d.retailer_brand
 AND l.extraction_date BETWEEN d.extraction_date - 29 AND d.extraction_date
GROUP BY ALL
