-- The standard price history of several selections of the staged rows, told apart by `build`.
WITH latest AS (SELECT max(extraction_date) AS day FROM stage_prices),
selections AS (
    SELECT 'full' AS build, NULL AS owner, day AS run_date, s.* FROM stage_prices s, latest
    UNION ALL
    SELECT 'by_retailer', retailer_brand, day, s.* FROM stage_prices s, latest
    UNION ALL
    SELECT 'past_stored_mark', NULL, day, s.* FROM stage_prices s, latest
    WHERE epoch_us(loaded_at_utc) > (SELECT epoch_us(max(valid_from)::TIMESTAMP) FROM stored_periods)),
days AS (
    SELECT build, owner, run_date, site_id, extraction_date, [price_e10, price_b7, price_e5, price_sdv] AS p
    FROM selections
    WHERE extraction_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY build, owner, site_id, extraction_date
        ORDER BY loaded_at_utc DESC NULLS FIRST, price_e10 DESC, price_b7 DESC, price_e5 DESC,
                 price_sdv DESC) = 1),
compared AS (
    SELECT *, lag(p) OVER (PARTITION BY build, owner, site_id ORDER BY extraction_date) AS before FROM days),
runs AS (
    SELECT *, max(extraction_date)
              FILTER (before[1] IS NULL OR list_bool_or([p[i] <> before[i] FOR i IN [1, 2, 3, 4]]))
              OVER (PARTITION BY build, owner, site_id ORDER BY extraction_date) AS run_start
    FROM compared)
SELECT build, owner, site_id,
       p[1] AS price_e10_pence, round(p[1] * 0.01, 2)::DECIMAL(10, 2) AS price_e10_gbp,
       p[2] AS price_b7_pence, round(p[2] * 0.01, 2)::DECIMAL(10, 2) AS price_b7_gbp,
       p[3] AS price_e5_pence, round(p[3] * 0.01, 2)::DECIMAL(10, 2) AS price_e5_gbp,
       p[4] AS price_sdv_pence, round(p[4] * 0.01, 2)::DECIMAL(10, 2) AS price_sdv_gbp,
       min(extraction_date) AS valid_from, nullif(max(extraction_date), run_date) AS valid_to
FROM runs
GROUP BY build, owner, site_id, run_date, run_start, p
