-- Daily means with and without deduplication. Whole-number division keeps them out of floating point:
-- cut off after nine places, a mean still rounds to the same seven.
WITH means AS (
    SELECT deduplicated, extraction_date, retailer_brand, count(DISTINCT site_id) AS station_count,
           ((sum(price_e10) * 1000000000)::HUGEINT // count(price_e10))::DECIMAL(28) * 0.000000001 AS e10,
           ((sum(price_b7) * 1000000000)::HUGEINT // count(price_b7))::DECIMAL(28) * 0.000000001 AS b7
    FROM (SELECT false AS deduplicated, * FROM stage_prices
          UNION ALL BY NAME
          SELECT true AS deduplicated, * FROM daily_snapshots)
    GROUP BY ALL)
SELECT deduplicated, extraction_date, retailer_brand,
       round(e10, 7)::DECIMAL(14, 7) AS avg_price_e10_pence,
       round(e10 * 0.01, 2)::DECIMAL(10, 2) AS avg_price_e10_gbp,
       round(b7, 7)::DECIMAL(14, 7) AS avg_price_b7_pence,
       round(b7 * 0.01, 2)::DECIMAL(10, 2) AS avg_price_b7_gbp,
       station_count
FROM means
