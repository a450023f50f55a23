WITH sides AS (
    SELECT side, brand, extracted_date, site_id,
           [try_cast(trim(nullif(text, '0')) AS DECIMAL(10, 3))
            FOR text IN [price_e10, price_b7, price_e5, price_sdv]]::VARCHAR AS prices
    FROM (SELECT 'file' AS side, * FROM file_entries UNION ALL BY NAME SELECT 'raw' AS side, * FROM raw_prices)
    QUALIFY count(DISTINCT side) OVER (PARTITION BY brand, extracted_date) = 2),
sites AS (
    SELECT brand, extracted_date, site_id,
           coalesce(list(prices) FILTER (side = 'file'), []) AS in_file,
           coalesce(list(prices) FILTER (side = 'raw'), []) AS in_raw
    FROM sides WHERE site_id IS NOT NULL GROUP BY ALL)
SELECT brand, extracted_date, site_id,
       CASE WHEN len(in_raw) = 0 THEN 'only_in_file' WHEN len(in_file) = 0 THEN 'only_in_raw'
            WHEN NOT list_has_all(in_raw, in_file) THEN 'prices_differ' END AS finding,
       len(in_file) AS file_rows, len(in_raw) AS raw_rows
FROM sites
WHERE finding IS NOT NULL
