SELECT site_id, retailer_brand, rival.id AS rival_site_id, rival.brand AS rival_brand, rival.metres AS distance_m
FROM (SELECT site_id, retailer_brand,
             min({metres: distance_m, id: other_id, brand: other_brand}) FILTER (other_brand <> retailer_brand)
                 AS rival
      FROM station_distances GROUP BY site_id, retailer_brand)
