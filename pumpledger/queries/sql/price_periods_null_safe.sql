SELECT site_id,
       price_e10 AS price_e10_pence, round(price_e10 * 0.01, 2)::DECIMAL(10, 2) AS price_e10_gbp,
       price_b7 AS price_b7_pence, round(price_b7 * 0.01, 2)::DECIMAL(10, 2) AS price_b7_gbp,
       price_e5 AS price_e5_pence, round(price_e5 * 0.01, 2)::DECIMAL(10, 2) AS price_e5_gbp,
       price_sdv AS price_sdv_pence, round(price_sdv * 0.01, 2)::DECIMAL(10, 2) AS price_sdv_gbp,
       valid_from, nullif(max(extraction_date), max(run_date)) AS valid_to
FROM (SELECT *, max(extraction_date) FILTER (step <> 'gap')
                OVER (PARTITION BY site_id ORDER BY extraction_date) AS valid_from
      FROM snapshot_steps)
GROUP BY ALL
