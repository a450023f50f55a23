WITH prices AS (
    SELECT site_id, extraction_date, unnest(['E10', 'B7', 'E5', 'SDV']) AS fuel,
           unnest([price_e10, price_b7, price_e5, price_sdv]) AS price
    FROM daily_snapshots),
centred AS (
    SELECT *, median(price::DECIMAL(11, 4)) OVER (PARTITION BY extraction_date, fuel) AS median_price
    FROM prices)
SELECT *, median(abs(price - median_price)::DECIMAL(13, 5)) OVER (PARTITION BY extraction_date, fuel)
              AS median_deviation
FROM centred
QUALIFY abs(price - median_price) > 5 * median_deviation
