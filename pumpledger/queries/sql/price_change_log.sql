SELECT site_id, fuel, extraction_date AS change_date, retailer_brand, district, old_price, price AS new_price,
       (price - old_price)::DECIMAL(10, 3) AS change_pence,
       (extraction_date - lag(held_since) OVER series)::INTEGER AS days_held
FROM quote_runs
WINDOW series AS (PARTITION BY site_id, fuel ORDER BY extraction_date)
QUALIFY price <> old_price
