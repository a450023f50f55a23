SELECT p.site_id, greatest(p.valid_from, v.valid_from) AS valid_from, least(p.valid_to, v.valid_to) AS valid_to,
       version_number, retailer_brand, station_name, postcode,
       price_e10_pence, price_b7_pence, price_e5_pence, price_sdv_pence
FROM price_periods_null_safe p
JOIN station_attribute_history v ON p.site_id = v.site_id
WHERE (p.valid_from > v.valid_to) IS NOT TRUE AND (v.valid_from > p.valid_to) IS NOT TRUE
