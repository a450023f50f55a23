WITH changes AS (
    SELECT *, count(*) OVER (PARTITION BY retailer_brand, fuel) AS leader_changes
    FROM price_change_log WHERE district IS NOT NULL),
followed AS (
    SELECT a.retailer_brand AS leader, b.retailer_brand AS follower, a.fuel, a.site_id, a.change_date,
           a.leader_changes, min(b.change_date - a.change_date) AS lag_days
    FROM changes a JOIN changes b USING (district, fuel)
    WHERE a.retailer_brand <> b.retailer_brand AND sign(a.change_pence) = sign(b.change_pence)
      AND b.change_date - a.change_date BETWEEN 1 AND 3
    GROUP BY ALL)
SELECT leader, follower, fuel, count(*) AS followed_changes, leader_changes, avg(lag_days) AS mean_lag_days
FROM followed
GROUP BY ALL
