SELECT city, property_type, deal, count(*) AS n, avg(price) AS avg_price, min(price) AS min_price,
       max(price) AS max_price, avg(area) AS avg_area, avg(bedrooms) AS avg_bedrooms, avg(bathrooms) AS avg_bathrooms
FROM clean_listings GROUP BY city, property_type, deal
