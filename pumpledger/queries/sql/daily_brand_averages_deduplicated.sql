SELECT * EXCLUDE (deduplicated) FROM retailer_means WHERE deduplicated
