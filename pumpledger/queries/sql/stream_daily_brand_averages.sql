SELECT * FROM daily_brand_averages
