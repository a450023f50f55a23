SELECT site_id, fuel, push_id, changed_at,
       lag(price) OVER (PARTITION BY site_id, fuel ORDER BY changed_at, push_id) AS old_price,
       price AS new_price, (price - old_price)::DECIMAL(10, 3) AS change_pence
FROM stream_price_updates
QUALIFY abs(change_pence) >= 5
