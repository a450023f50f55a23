WITH gaps AS (
    SELECT *, epoch(changed_at) - lag(epoch(changed_at)) OVER (PARTITION BY retailer ORDER BY changed_at) AS gap
    FROM stream_price_updates)
SELECT retailer, min(changed_at) AS wave_start, max(changed_at) AS wave_end, count(*) AS update_count,
       count(DISTINCT push_id) AS push_count, count(DISTINCT site_id) AS site_count
FROM (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY retailer ORDER BY changed_at) AS wave FROM gaps)
GROUP BY retailer, wave
