WITH spans AS (
    SELECT site_id, valid_from, max(coalesce(valid_to, DATE 'infinity')) AS last_day
    FROM stored_periods
    WHERE (valid_to < valid_from) IS NOT TRUE
    GROUP BY ALL)
SELECT a.site_id, a.valid_from AS first_from, b.valid_from AS second_from,
       nullif(least(a.last_day, b.last_day), DATE 'infinity') AS overlap_to,
       (overlap_to - second_from + 1)::INTEGER AS overlap_days
FROM spans a JOIN spans b ON a.site_id = b.site_id AND a.valid_from < b.valid_from AND a.last_day >= b.valid_from
