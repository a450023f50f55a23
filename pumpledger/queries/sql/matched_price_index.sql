WITH deliveries AS (
    SELECT retailer_brand, fuel, extraction_date,
           lag(extraction_date) OVER (PARTITION BY retailer_brand, fuel ORDER BY extraction_date) AS previous_date
    FROM fuel_quotes GROUP BY retailer_brand, fuel, extraction_date),
earlier AS (
    SELECT site_id, retailer_brand, fuel, extraction_date AS previous_date, price AS previous_price
    FROM fuel_quotes),
links AS (
    SELECT retailer_brand, fuel, extraction_date, count(previous_price) AS matched_sites,
           coalesce(geomean(price / previous_price), 1) AS link_ratio
    FROM fuel_quotes
    JOIN deliveries USING (retailer_brand, fuel, extraction_date)
    LEFT JOIN earlier USING (site_id, retailer_brand, fuel, previous_date)
    GROUP BY ALL)
SELECT *, 100 * product(link_ratio) OVER (PARTITION BY retailer_brand, fuel ORDER BY extraction_date)
              AS index_value
FROM links
