WITH changes AS (
    SELECT * EXCLUDE (extraction_date, preference)
    FROM ranked_descriptions
    WHERE last_updated_at > (SELECT max(last_updated_at) FROM stored_stations)
    QUALIFY preference = min(preference) OVER (PARTITION BY site_id))
SELECT * FROM stored_stations ANTI JOIN changes USING (site_id)
UNION ALL
SELECT changes.* FROM changes LEFT JOIN stored_stations USING (site_id)
