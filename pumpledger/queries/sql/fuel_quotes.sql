SELECT site_id, extraction_date, fuel, price, retailer_brand,
       CASE WHEN length(compact) >= 5 THEN left(compact, -3) END AS district
FROM (SELECT *, unnest(['E10', 'B7', 'E5', 'SDV']) AS fuel,
             unnest([price_e10, price_b7, price_e5, price_sdv]) AS price,
             translate(postcode, 'abcdefghijklmnopqrstuvwxyz ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS compact
      FROM daily_snapshots)
WHERE site_id IS NOT NULL AND price BETWEEN 100 AND 300
