SELECT fuel, grouping(month_start, retailer_brand, area)::INTEGER AS rollup_level,
       month_start, retailer_brand, area, count(*) AS quote_count, count(DISTINCT site_id) AS site_count,
       avg(price) AS mean_price, median(price::DOUBLE) AS median_price,
       min(price) AS low_price, max(price) AS high_price
FROM (SELECT *, date_trunc('month', extraction_date)::DATE AS month_start,
             nullif(regexp_extract(district, '^[A-Za-z]*'), '') AS area
      FROM fuel_quotes)
GROUP BY fuel, CUBE (month_start, retailer_brand, area)
