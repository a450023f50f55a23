SELECT *, failures = 0 AS passed, max(failures) OVER () = 0 AS gate_open
FROM (SELECT 'periods_site_not_null' AS check_name, count(*) - count(site_id) AS failures FROM stored_periods
      UNION ALL SELECT 'periods_from_not_null', count(*) - count(valid_from) FROM stored_periods
      UNION ALL SELECT 'periods_e10_not_null', count(*) - count(price_e10_pence) FROM stored_periods
      UNION ALL SELECT 'periods_e10_range', count(*) FROM check_price_range
      UNION ALL SELECT 'periods_site_known', count(*) FROM check_orphan_periods
      UNION ALL SELECT 'periods_key_unique', count(*) FROM check_unique_keys WHERE table_name = 'stored_periods'
      UNION ALL SELECT 'stations_site_not_null', count(*) - count(site_id) FROM stored_stations
      UNION ALL SELECT 'stations_site_unique', count(*) FROM check_unique_keys
                WHERE table_name = 'stored_stations')
