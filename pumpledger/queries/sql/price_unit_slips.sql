SELECT s.site_id, s.extraction_date, s.fuel, s.price, unit, (s.price * factor)::DECIMAL(10, 3) AS corrected_price,
       q.price AS previous_price
FROM (SELECT site_id, extraction_date, unnest(['E10', 'B7', 'E5', 'SDV']) AS fuel,
             unnest([price_e10, price_b7, price_e5, price_sdv]) AS price
      FROM daily_snapshots) s
ASOF JOIN fuel_quotes q ON s.site_id = q.site_id AND s.fuel = q.fuel AND s.extraction_date > q.extraction_date
JOIN (VALUES ('pounds', 100), ('tenths', 0.1)) units(unit, factor) ON abs(s.price * factor - q.price) <= 15
WHERE s.price * factor BETWEEN 100 AND 300
