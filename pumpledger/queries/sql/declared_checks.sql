WITH results(check_name, table_name, severity, rows_checked, failures) AS (
    SELECT 'e10_present', 'stored_periods', 'warn', count(*), count(*) - count(price_e10_pence) FROM stored_periods
    UNION ALL
    SELECT 'b7_range', 'stored_periods', 'warn', count(*), count(*) FILTER (price_b7_pence NOT BETWEEN 100 AND 300)
    FROM stored_periods
    UNION ALL
    SELECT 'period_end_unique', 'stored_periods', 'warn', count(*), count(*) FILTER (nth = 2)
    FROM (SELECT row_number() OVER (PARTITION BY site_id, valid_to) AS nth FROM stored_periods)
    UNION ALL
    SELECT 'latitude_range', 'stored_stations', 'warn', count(*), count(*) FILTER (latitude NOT BETWEEN -90 AND 90)
    FROM stored_stations
    UNION ALL
    SELECT 'address_unique', 'stored_stations', 'warn', count(*), count(address) FILTER (nth = 2)
    FROM (SELECT address, row_number() OVER (PARTITION BY address) AS nth FROM stored_stations)
    UNION ALL
    SELECT 'retailer_known', 'raw_prices', 'warn', count(*), count(brand) FILTER (retailer IS NULL)
    FROM raw_prices LEFT JOIN retailers ON brand = retailer
    UNION ALL
    SELECT 'day_present', 'raw_prices', 'error', count(*), count(*) - count(extracted_date) FROM raw_prices
    UNION ALL
    SELECT 'url_unique', 'retailers', 'error', count(*), count(feed_url) FILTER (nth = 2)
    FROM (SELECT feed_url, row_number() OVER (PARTITION BY feed_url) AS nth FROM retailers))
SELECT *, failures = 0 AS passed, bool_and(failures = 0 OR severity = 'warn') OVER () AS gate_open FROM results
