SELECT brand, extracted_date,
       (row_number() OVER (PARTITION BY brand, extracted_date ORDER BY processed_at NULLS LAST))::INTEGER
           AS load_number,
       processed_at, count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows,
       count(DISTINCT site_id) AS site_count,
       (timezone('UTC', processed_at)::DATE - extraction_date)::INTEGER AS delay_days
FROM raw_prices whole_row LEFT JOIN feed_days USING (extracted_date)
GROUP BY brand, extracted_date, extraction_date, processed_at
