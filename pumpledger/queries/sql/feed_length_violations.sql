SELECT *
FROM (SELECT file_path, entry_number, column_name, length(value)::INTEGER AS value_length,
             CASE column_name WHEN 'brand' THEN 50 WHEN 'site_id' THEN 100 WHEN 'postcode' THEN 20 ELSE 255 END
                 AS max_length
      FROM file_entries
      UNPIVOT (value FOR column_name IN (brand, site_id, station_name, address, postcode, latitude, longitude,
                                         price_b7, price_e10, price_e5, price_sdv, extracted_date)))
WHERE value_length > max_length
