SELECT p.*, d.* EXCLUDE (site_id, last_updated_at)
FROM price_periods p LEFT JOIN station_dimension d ON p.site_id = d.site_id
