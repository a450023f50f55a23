SELECT 'stage_prices' AS model_name, count(*) AS row_count, count(DISTINCT site_id) AS site_count,
       sum(price_e10)::DECIMAL(38, 7) AS e10_total
FROM stage_prices
UNION ALL
SELECT 'audit_suspicious_prices', count(*), count(DISTINCT site_id), sum(price_e10)::DECIMAL(38, 7)
FROM audit_suspicious_prices WHERE is_suspicious_price
UNION ALL
SELECT 'station_dimension', count(*), count(DISTINCT site_id), NULL FROM station_dimension
UNION ALL
SELECT 'price_periods', count(*), count(DISTINCT site_id), sum(price_e10_pence)::DECIMAL(38, 7)
FROM price_periods
UNION ALL
SELECT 'current_prices', count(*), count(DISTINCT site_id), sum(price_e10_pence)::DECIMAL(38, 7)
FROM current_prices
UNION ALL
SELECT 'daily_brand_averages', count(*), NULL, sum(avg_price_e10_pence) FROM daily_brand_averages
