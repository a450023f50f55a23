SELECT * FROM price_periods WHERE valid_to IS NULL
