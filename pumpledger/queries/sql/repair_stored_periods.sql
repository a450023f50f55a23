WITH kept AS (
    SELECT * FROM stored_periods
    WHERE site_id IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY site_id, valid_from
        ORDER BY price_e10_pence DESC, price_e10_gbp DESC, price_b7_pence DESC, price_b7_gbp DESC,
                 price_e5_pence DESC, price_e5_gbp DESC, price_sdv_pence DESC, price_sdv_gbp DESC,
                 valid_to DESC) = 1),
ends AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY site_id ORDER BY valid_from) AS next_from,
           CASE WHEN valid_to < valid_from THEN valid_from
                WHEN next_from IS NOT NULL AND (valid_to IS NULL OR valid_to >= next_from) THEN next_from - 1
                ELSE valid_to END AS new_to
    FROM kept)
SELECT * EXCLUDE (next_from, new_to) REPLACE (new_to AS valid_to),
       new_to IS DISTINCT FROM ends.valid_to AS end_changed
FROM ends
