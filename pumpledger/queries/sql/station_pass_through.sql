SELECT site_id, fuel, count(*) AS quote_count, regr_slope(price, market_price) AS slope,
       avg(price) AS mean_price, avg(market_price) AS mean_market, corr(price, market_price) ** 2 AS r_squared
FROM fuel_quotes JOIN market_prices USING (extraction_date, fuel)
GROUP BY site_id, fuel
HAVING count(*) >= 14 AND count(DISTINCT price) > 1 AND count(DISTINCT market_price) > 1
