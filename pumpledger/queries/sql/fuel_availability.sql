SELECT brand, extracted_date, fuel, count(nullif(price, 0)) AS priced_rows,
       count(*) FILTER (text = '0') AS marker_rows, count(*) FILTER (price = 0) AS zero_rows,
       count(*) - priced_rows - marker_rows - zero_rows AS unreadable_rows,
       round(((sum(price) * 1000000000)::HUGEINT // nullif(priced_rows, 0))::DECIMAL(28) * 0.000000001, 7)
           ::DECIMAL(14, 7) AS mean_price
FROM (SELECT brand, extracted_date, unnest(['E10', 'B7', 'E5', 'SDV']) AS fuel,
             unnest([price_e10, price_b7, price_e5, price_sdv]) AS text
      FROM raw_prices)
LEFT JOIN typed_numbers USING (text)
GROUP BY brand, extracted_date, fuel
