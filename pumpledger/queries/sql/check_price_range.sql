SELECT site_id, valid_from, price_e10_pence, if(price_e10_pence < 100, 'low', 'high') AS breach
FROM stored_periods
WHERE price_e10_pence NOT BETWEEN 100 AND 300
