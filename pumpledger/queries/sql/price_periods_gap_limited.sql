SELECT site_id, price_e10 AS price_e10_pence, price_b7 AS price_b7_pence, price_e5 AS price_e5_pence,
       price_sdv AS price_sdv_pence, valid_from, nullif(max(extraction_date), max(run_date)) AS valid_to,
       count(*) AS days_seen, any_value(step) AS start_reason
FROM (SELECT *, max(extraction_date) FILTER (step IS NOT NULL)
                OVER (PARTITION BY site_id ORDER BY extraction_date) AS valid_from
      FROM snapshot_steps)
GROUP BY ALL
