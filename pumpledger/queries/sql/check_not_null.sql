SELECT 'stored_periods' AS table_name, 'site_id' AS column_name, site_id, valid_from
FROM stored_periods WHERE site_id IS NULL
UNION ALL
SELECT 'stored_periods', 'valid_from', site_id, valid_from FROM stored_periods WHERE valid_from IS NULL
UNION ALL
SELECT 'stored_periods', 'price_e10_pence', site_id, valid_from
FROM stored_periods WHERE price_e10_pence IS NULL
UNION ALL
SELECT 'stored_stations', 'site_id', site_id, NULL FROM stored_stations WHERE site_id IS NULL
