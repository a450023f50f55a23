WITH changes AS (SELECT * EXCLUDE (build, owner) FROM history_builds WHERE build = 'past_stored_mark')
SELECT * FROM stored_periods ANTI JOIN changes USING (site_id, valid_from)
UNION ALL
SELECT changes.* FROM changes LEFT JOIN stored_periods USING (site_id, valid_from)
