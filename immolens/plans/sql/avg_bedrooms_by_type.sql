SELECT city, property_type, avg(bedrooms) AS avg_bedrooms FROM clean_listings GROUP BY city, property_type
