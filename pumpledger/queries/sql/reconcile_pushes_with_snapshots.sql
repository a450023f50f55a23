SELECT site_id, extraction_date, fuel, q.price AS snapshot_price, u.price AS pushed_price, changed_at, push_id,
       q.price = u.price AS agrees
FROM fuel_quotes q JOIN stream_price_updates u USING (site_id, fuel)
WHERE epoch(changed_at) <= epoch(extraction_date + INTERVAL 9 HOURS)
QUALIFY row_number() OVER (
    PARTITION BY site_id, extraction_date, fuel ORDER BY changed_at DESC, push_id DESC) = 1
