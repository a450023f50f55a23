WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY extraction_date) AS n FROM daily_snapshots),
flagged AS (
    SELECT s.site_id, s.extraction_date, s.price_e10, s.price_b7, s.price_e5, s.price_sdv,
           p.price_e10 AS previous_price_e10, p.price_b7 AS previous_price_b7,
           p.price_e5 AS previous_price_e5, p.price_sdv AS previous_price_sdv,
           list_bool_or([p.price_e10 IS NULL, s.price_e10 <> p.price_e10, s.price_b7 <> p.price_b7,
                         s.price_e5 <> p.price_e5, s.price_sdv <> p.price_sdv]) AS starts_run
    FROM numbered s
    LEFT JOIN numbered p ON p.site_id IS NOT DISTINCT FROM s.site_id AND p.n = s.n - 1)
SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY site_id ORDER BY extraction_date) AS run_number,
       CASE WHEN extraction_date = min(extraction_date) OVER (PARTITION BY site_id) THEN 'first'
            WHEN price_e10 <> previous_price_e10 OR price_b7 <> previous_price_b7
              OR price_e5 <> previous_price_e5 OR price_sdv <> previous_price_sdv THEN 'price'
            WHEN starts_run THEN 'no_previous_e10' END AS start_reason
FROM flagged
