SELECT retailer, feed_date, timezone('UTC', stated) AS last_updated,
       (feed_date - stated::DATE)::INTEGER AS age_days,
       CASE WHEN age_days < 0 THEN 'future' WHEN age_days <= 1 THEN 'fresh' WHEN age_days > 1 THEN 'stale'
            ELSE 'unknown' END AS freshness,
       json_array_length(stations)::BIGINT AS entry_count
FROM (SELECT *, try_strptime(regexp_extract(document ->> '$.last_updated', '^\d\d/\d\d/\d{4} \d\d:\d\d:\d\d$'),
                             '%d/%m/%Y %H:%M:%S') AS stated
      FROM opened_files WHERE reason IS NULL)
