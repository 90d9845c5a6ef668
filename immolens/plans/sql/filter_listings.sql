SELECT listing_id, city, property_type, price FROM clean_listings
WHERE city = 'Marrakech' AND price >= 500000
