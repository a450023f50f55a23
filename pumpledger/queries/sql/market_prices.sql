-- The mean quote of each day and fuel, to seven places.
SELECT extraction_date, fuel,
       round(((sum(price) * 1000000000)::HUGEINT // count(*))::DECIMAL(28) * 0.000000001, 7)::DECIMAL(14, 7)
           AS market_price
FROM fuel_quotes
GROUP BY ALL
