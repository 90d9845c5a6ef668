SELECT property_type, avg(price) AS avg_price FROM clean_listings GROUP BY property_type
