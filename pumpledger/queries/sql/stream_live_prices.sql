SELECT site_id, fuel, price, retailer, changed_at, push_id, count(*) OVER series AS update_count
FROM stream_price_updates
WINDOW series AS (PARTITION BY site_id, fuel)
QUALIFY row_number() OVER (series ORDER BY changed_at DESC, push_id DESC) = 1
