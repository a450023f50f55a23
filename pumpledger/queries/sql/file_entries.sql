-- Every station entry of the usable files, with the text columns that it gives the raw table.
SELECT file_path, feed_date, entry_number, entry, retailer AS brand,
       entry ->> '$.site_id' AS site_id, entry ->> '$.brand' AS station_name,
       entry ->> '$.address' AS address, entry ->> '$.postcode' AS postcode,
       entry ->> '$.location.latitude' AS latitude, entry ->> '$.location.longitude' AS longitude,
       coalesce(entry ->> '$.prices.B7', '0') AS price_b7, coalesce(entry ->> '$.prices.E10', '0') AS price_e10,
       coalesce(entry ->> '$.prices.E5', '0') AS price_e5, coalesce(entry ->> '$.prices.SDV', '0') AS price_sdv,
       strftime(feed_date, '%Y_%m_%d') AS extracted_date
FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1)::INTEGER AS entry_number
      FROM (SELECT file_path, feed_date, retailer, json_extract(stations, '$[*]') AS entries
            FROM opened_files WHERE reason IS NULL))
