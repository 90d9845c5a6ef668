SELECT advert_id, scraped_at, title,
       CASE WHEN regexp_matches(regexp_replace(price, '[^0-9.]', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
            THEN CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) END AS price,
       city, district, posted,
       CASE WHEN regexp_matches(bedrooms, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(bedrooms AS DOUBLE) END AS bedrooms,
       CASE WHEN regexp_matches(bathrooms, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(bathrooms AS DOUBLE) END AS bathrooms,
       CASE WHEN regexp_matches(replace(area, ' m²', ''), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
             AND trunc(CAST(replace(area, ' m²', '') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647
            THEN CAST(trunc(CAST(replace(area, ' m²', '') AS DOUBLE)) AS INTEGER) END AS area,
       url, deal,
       CASE WHEN property_type = 'villa & riad' THEN 'villa&riad' ELSE property_type END AS property_type,
       price AS raw_price, area AS raw_area, bedrooms AS raw_bedrooms, bathrooms AS raw_bathrooms
FROM adverts
