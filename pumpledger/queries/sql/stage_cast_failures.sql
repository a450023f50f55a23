SELECT brand, column_name, raw_value, count(*) AS row_count, count(DISTINCT site_id) AS site_count
FROM raw_prices
UNPIVOT (raw_value FOR column_name IN (latitude, longitude, price_b7, price_e10, price_e5, price_sdv,
                                       extracted_date))
LEFT JOIN typed_numbers ON text = raw_value
LEFT JOIN feed_days ON feed_days.extracted_date = raw_value
WHERE CASE WHEN column_name = 'extracted_date' THEN extraction_date IS NULL
           WHEN column_name LIKE 'price%' THEN price IS NULL AND raw_value <> '0'
           ELSE coordinate IS NULL END
GROUP BY ALL
