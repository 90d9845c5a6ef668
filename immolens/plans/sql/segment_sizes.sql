SELECT city, property_type, count(*) AS n FROM clean_listings GROUP BY city, property_type
