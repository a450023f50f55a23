WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM raw_prices
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        brand, site_id, station_name, address, postcode, latitude, longitude,
        price_b7, price_e10, price_e5, price_sdv, extracted_date))
    GROUP BY ALL)
SELECT column_name, sum(n)::BIGINT AS row_count, sum(if(value IS NULL, n, 0))::BIGINT AS null_count,
       sum(if(regexp_full_match(value, ' *'), n, 0))::BIGINT AS blank_count, count(value) AS distinct_count,
       max(length(value))::INTEGER AS max_length,
       any_value(value ORDER BY n DESC, value) AS top_value, max(if(value IS NULL, 0, n)) AS top_count
FROM counts
GROUP BY column_name
