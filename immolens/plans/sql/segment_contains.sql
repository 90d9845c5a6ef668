SELECT listing_id, city, property_type FROM clean_listings
WHERE contains(lower(city), lower('el')) AND lower(property_type) = lower('Maisons')
