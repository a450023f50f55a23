SELECT site_id, fuel, held_since AS first_date, max(extraction_date) AS last_date, price,
       count(*) AS quote_count, arg_max(retailer_brand, extraction_date) AS retailer_brand,
       last_date = (SELECT max(extraction_date) FROM fuel_quotes) AS ongoing
FROM quote_runs
GROUP BY site_id, fuel, held_since, price
HAVING last_date - first_date >= 21
