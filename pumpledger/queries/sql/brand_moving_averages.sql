SELECT d.retailer_brand, d.fuel, d.extraction_date,
       avg(price) FILTER (q.extraction_date = d.extraction_date) AS mean_1d,
       avg(price) FILTER (q.extraction_date > d.extraction_date - 7) AS mean_7d,
       avg(price) AS mean_28d, min(price) AS low_28d, max(price) AS high_28d, count(*) AS quotes_28d
FROM (SELECT DISTINCT retailer_brand, fuel, extraction_date FROM fuel_quotes) d
JOIN fuel_quotes q ON q.retailer_brand = d.retailer_brand AND q.fuel = d.fuel
 AND q.extraction_date BETWEEN d.extraction_date - 27 AND d.extraction_date
GROUP BY d.retailer_brand, d.fuel, d.extraction_date
