SELECT site_id, brand AS retailer_brand, station_name, address, postcode,
       north.coordinate AS latitude, east.coordinate AS longitude,
       e10.price AS price_e10, b7.price AS price_b7, e5.price AS price_e5, sdv.price AS price_sdv,
       CASE WHEN regexp_full_match(extracted_date, '[0-9]{4}_[0-9]{2}_[0-9]{2}')
            THEN try_cast(replace(extracted_date, '_', '-') AS DATE) END AS extraction_date,
       processed_at AS loaded_at_utc
FROM raw_prices raw
LEFT JOIN typed_numbers north ON north.text = raw.latitude
LEFT JOIN typed_numbers east ON east.text = raw.longitude
LEFT JOIN typed_numbers e10 ON e10.text = raw.price_e10
LEFT JOIN typed_numbers b7 ON b7.text = raw.price_b7
LEFT JOIN typed_numbers e5 ON e5.text = raw.price_e5
LEFT JOIN typed_numbers sdv ON sdv.text = raw.price_sdv
