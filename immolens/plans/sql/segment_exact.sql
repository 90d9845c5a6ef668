SELECT listing_id, city, district, property_type, deal, price, area, bedrooms, bathrooms
FROM clean_listings WHERE city = 'Casablanca' AND property_type = 'appartements'
