SELECT site_id, count(DISTINCT retailer_brand) AS retailer_count, min(retailer_brand) AS first_retailer,
       max(retailer_brand) AS last_retailer, count(*) AS row_count,
       count(DISTINCT extraction_date) FILTER (retailers_that_day > 1) AS shared_days
FROM (SELECT *, count(DISTINCT retailer_brand) OVER (PARTITION BY site_id, extraction_date) AS retailers_that_day
      FROM stage_prices WHERE site_id IS NOT NULL)
GROUP BY site_id
HAVING retailer_count > 1
