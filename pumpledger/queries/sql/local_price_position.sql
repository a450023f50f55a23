SELECT q.site_id, q.extraction_date, q.fuel, q.price, count(n.price) AS neighbour_count,
       count(*) FILTER (n.price < q.price) AS cheaper_count,
       min(n.price) AS neighbour_low, avg(n.price) AS neighbour_mean
FROM fuel_quotes q
JOIN station_distances d ON d.site_id = q.site_id AND distance_m <= 5000
LEFT JOIN fuel_quotes n ON n.site_id = nullif(other_id, q.site_id)
      AND n.extraction_date = q.extraction_date AND n.fuel = q.fuel
GROUP BY q.site_id, q.extraction_date, q.fuel, q.price
