-- The raw table's spelling of each readable day.
SELECT DISTINCT extraction_date, strftime(extraction_date, '%Y_%m_%d') AS extracted_date FROM stage_prices
