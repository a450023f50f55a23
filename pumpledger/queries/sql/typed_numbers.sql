-- The coordinate and the price that each numeric text of the raw table stands for.
SELECT text,
       CASE WHEN isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS coordinate,
       CASE WHEN text <> '0' THEN try_cast(trim(text) AS DECIMAL(10, 3)) END AS price
FROM (SELECT DISTINCT unnest([latitude, longitude, price_e10, price_b7, price_e5, price_sdv]) AS text
      FROM raw_prices)
WHERE regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
