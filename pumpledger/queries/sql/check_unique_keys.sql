SELECT 'stored_periods' AS table_name, site_id, valid_from, count(*) AS row_count,
       count(DISTINCT whole_row) AS distinct_rows
FROM stored_periods whole_row GROUP BY site_id, valid_from HAVING count(*) > 1
UNION ALL
SELECT 'stored_stations', site_id, NULL, count(*), count(DISTINCT whole_row)
FROM stored_stations whole_row GROUP BY site_id HAVING count(site_id) > 1
