-- Staged rows numbered per site, from the one that describes it best.
SELECT site_id, retailer_brand, station_name, address, postcode, latitude, longitude,
       loaded_at_utc AS last_updated_at, extraction_date,
       row_number() OVER (
           PARTITION BY site_id
           ORDER BY loaded_at_utc DESC NULLS FIRST, retailer_brand DESC, station_name DESC, address DESC,
                    postcode DESC, latitude DESC, longitude DESC) AS preference
FROM stage_prices
