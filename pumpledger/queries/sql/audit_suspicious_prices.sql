SELECT *, (price_e10 NOT BETWEEN 100 AND 250) IS TRUE AS is_suspicious_price
FROM stage_prices
