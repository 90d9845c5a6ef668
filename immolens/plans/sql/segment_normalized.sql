SELECT listing_id, city, property_type FROM clean_listings WHERE lower(trim(city, ' ')) = lower('Rabat')
