WITH days AS (
    SELECT *, (retailer_brand, station_name, address, postcode, latitude, longitude) AS description
    FROM ranked_descriptions
    WHERE site_id IS NOT NULL AND extraction_date IS NOT NULL
    QUALIFY preference = min(preference) OVER (PARTITION BY site_id, extraction_date)),
starts AS (
    SELECT * FROM days
    QUALIFY description IS DISTINCT FROM lag(description) OVER (PARTITION BY site_id ORDER BY extraction_date))
SELECT site_id, (row_number() OVER site)::INTEGER AS version_number,
       retailer_brand, station_name, address, postcode, latitude, longitude,
       extraction_date AS valid_from, lead(extraction_date) OVER site - 1 AS valid_to
FROM starts
WINDOW site AS (PARTITION BY site_id ORDER BY extraction_date)
