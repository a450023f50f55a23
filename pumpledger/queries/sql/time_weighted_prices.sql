WITH prices AS (
    SELECT site_id, valid_from, coalesce(valid_to, (SELECT max(extraction_date) FROM stage_prices)) AS last_day,
           unnest(['E10', 'B7', 'E5', 'SDV']) AS fuel,
           unnest([price_e10_pence, price_b7_pence, price_e5_pence, price_sdv_pence]) AS price
    FROM price_periods_null_safe
    WHERE site_id IS NOT NULL)
SELECT site_id, fuel, date_trunc('month', day)::DATE AS month_start, count(*) AS days_covered,
       count(DISTINCT valid_from) AS period_count, avg(price) AS mean_price
FROM (SELECT *, unnest(generate_series(valid_from, last_day, INTERVAL 1 DAY)) AS day
      FROM prices WHERE price BETWEEN 100 AND 300)
GROUP BY ALL
