-- Snapshots with how each differs from the site's previous one, null being equal only to null.
SELECT *, CASE WHEN row_number() OVER site = 1 THEN 'first'
               WHEN [price_e10, price_b7, price_e5, price_sdv]
                    IS DISTINCT FROM lag([price_e10, price_b7, price_e5, price_sdv]) OVER site THEN 'price'
               WHEN extraction_date - lag(extraction_date) OVER site > 3 THEN 'gap' END AS step,
       max(extraction_date) OVER () AS run_date
FROM daily_snapshots
WINDOW site AS (PARTITION BY site_id ORDER BY extraction_date)
