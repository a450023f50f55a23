SELECT site_id, valid_from, valid_to
FROM stored_periods ANTI JOIN stored_stations USING (site_id)
WHERE site_id IS NOT NULL
