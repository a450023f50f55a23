SELECT c.site_id, c.fuel, price_date, price, (price_date - extraction_date)::INTEGER AS age_days
FROM (SELECT site_id, fuel,
             unnest(generate_series(min(extraction_date), max(extraction_date), INTERVAL 1 DAY))::DATE
                 AS price_date
      FROM fuel_quotes GROUP BY site_id, fuel) c
ASOF JOIN fuel_quotes q ON c.site_id = q.site_id AND c.fuel = q.fuel AND price_date >= extraction_date
