SELECT * EXCLUDE (extraction_date, preference)
FROM ranked_descriptions
WHERE preference = 1
