SELECT fuel, date_trunc('week', extraction_date)::DATE AS week_start, count(*) AS quote_count,
       quantile_disc(price, 0.05) AS p05, quantile_disc(price, 0.25) AS p25, quantile_disc(price, 0.5) AS p50,
       quantile_disc(price, 0.75) AS p75, quantile_disc(price, 0.95) AS p95
FROM fuel_quotes
GROUP BY fuel, ROLLUP (week_start)
