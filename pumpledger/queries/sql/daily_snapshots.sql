SELECT site_id, extraction_date, retailer_brand, postcode,
       price_e10, price_b7, price_e5, price_sdv, loaded_at_utc
FROM stage_prices
WHERE extraction_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY site_id, extraction_date
    ORDER BY loaded_at_utc DESC NULLS FIRST, price_e10 DESC, price_b7 DESC, price_e5 DESC, price_sdv DESC,
             retailer_brand DESC, postcode DESC) = 1
