SELECT extraction_date, district, fuel, (row_number() OVER (market ORDER BY price, site_id))::INTEGER AS place,
       site_id, retailer_brand, price, (max(price) OVER market - price)::DECIMAL(10, 3) AS saving_pence,
       count(*) OVER market AS site_count
FROM fuel_quotes
WHERE district IS NOT NULL
WINDOW market AS (PARTITION BY extraction_date, district, fuel)
QUALIFY place <= 3
