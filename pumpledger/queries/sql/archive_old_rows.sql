SELECT CASE WHEN extraction_date < (SELECT max(extraction_date) - 30 FROM feed_days) THEN 'archive'
            ELSE 'live' END AS tier,
       extracted_date, count(*) AS row_count, count(DISTINCT site_id) AS site_count
FROM raw_prices LEFT JOIN feed_days USING (extracted_date)
GROUP BY extraction_date, extracted_date
