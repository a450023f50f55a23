SELECT retailer, fuel, to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start,
       count(*) AS update_count, min(price) AS low_price, max(price) AS high_price, avg(price) AS mean_price,
       last(price ORDER BY changed_at, push_id, price) AS last_price
FROM stream_price_updates
WHERE received_at <= changed_at + INTERVAL 24 HOURS
GROUP BY ALL
