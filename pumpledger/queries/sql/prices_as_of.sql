WITH mondays AS (
    SELECT day::DATE AS as_of_date
    FROM (SELECT unnest(generate_series(min(valid_from), max(valid_from), INTERVAL 1 DAY)) AS day
          FROM stored_periods)
    WHERE isodow(day) = 1)
SELECT as_of_date, site_id, valid_from, price_e10_pence, price_b7_pence, price_e5_pence, price_sdv_pence,
       count(*) OVER (PARTITION BY as_of_date, site_id) AS covering_rows
FROM mondays
JOIN stored_periods ON valid_from <= as_of_date AND (valid_to IS NULL OR valid_to >= as_of_date)
WHERE site_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY as_of_date, site_id
    ORDER BY valid_from DESC, price_e10_pence DESC, price_b7_pence DESC, price_e5_pence DESC,
             price_sdv_pence DESC) = 1
