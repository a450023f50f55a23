SELECT * EXCLUDE (deduplicated)
FROM retailer_means
WHERE NOT deduplicated
ORDER BY extraction_date DESC NULLS FIRST, avg_price_e10_pence NULLS LAST
