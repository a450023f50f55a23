WITH ranked AS (
    SELECT extraction_date, fuel, retailer_brand, count(*) AS site_count,
           round(((sum(price) * 1000000000)::HUGEINT // count(*))::DECIMAL(28) * 0.000000001, 7)::DECIMAL(14, 7)
               AS mean_price,
           market_price, (mean_price - market_price)::DECIMAL(14, 7) AS premium_pence,
           (rank() OVER (PARTITION BY extraction_date, fuel ORDER BY mean_price))::INTEGER AS price_rank
    FROM fuel_quotes JOIN market_prices USING (extraction_date, fuel)
    GROUP BY extraction_date, fuel, retailer_brand, market_price)
SELECT today.*, yesterday.price_rank AS previous_rank
FROM ranked today
LEFT JOIN ranked yesterday ON yesterday.extraction_date = today.extraction_date - 1
      AND yesterday.fuel = today.fuel AND yesterday.retailer_brand = today.retailer_brand
