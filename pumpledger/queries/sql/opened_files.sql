-- Feed files with their address, their station list and the reason why they give no rows.
WITH addressed AS (
    SELECT file_path, CASE WHEN json_valid(body) THEN body END AS document,
           try_cast(replace(regexp_extract(file_path, '^[^/]+/(\d{4}_\d\d_\d\d)\.json$', 1), '_', '-') AS DATE)
               AS feed_date
    FROM feed_files),
listed AS (
    SELECT *, document -> [k FOR k IN json_keys(document) IF lower(k) = 'stations'][1] AS stations
    FROM addressed)
SELECT *, CASE WHEN feed_date IS NOT NULL THEN split_part(file_path, '/', 1) END AS retailer,
       CASE WHEN feed_date IS NULL THEN 'bad_path'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN stations IS NULL THEN 'no_stations'
            WHEN json_type(stations) <> 'ARRAY' THEN 'not_a_list'
            WHEN json_array_length(stations) = 0 THEN 'empty' END AS reason
FROM listed
