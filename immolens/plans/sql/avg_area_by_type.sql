SELECT city, property_type, avg(area) AS avg_area FROM clean_listings GROUP BY city, property_type
