-- Quotes with the price before them, and the day since which the price has stood.
SELECT *, max(extraction_date) FILTER (price IS DISTINCT FROM old_price)
          OVER (PARTITION BY site_id, fuel ORDER BY extraction_date) AS held_since
FROM (SELECT *, lag(price) OVER (PARTITION BY site_id, fuel ORDER BY extraction_date) AS old_price
      FROM fuel_quotes)
