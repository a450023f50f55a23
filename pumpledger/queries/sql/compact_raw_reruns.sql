SELECT * EXCLUDE (processed_at),
       CASE WHEN count(processed_at) = count(*) THEN max(processed_at) END AS processed_at, count(*) AS copies
FROM raw_prices
GROUP BY ALL
