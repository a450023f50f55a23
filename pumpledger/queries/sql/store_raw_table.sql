WITH stored AS (
    SELECT * REPLACE (coalesce(processed_at, TIMESTAMPTZ '2024-04-03 00:00:00+00') AS processed_at)
    FROM raw_prices)
SELECT 'by_retailer' AS read_name, * FROM stored
WHERE brand = (SELECT brand FROM stored GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 1)
UNION ALL
SELECT 'by_day', * FROM stored
WHERE extracted_date = (SELECT strftime(max(extraction_date), '%Y_%m_%d') FROM stage_prices)
