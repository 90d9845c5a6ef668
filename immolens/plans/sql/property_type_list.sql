SELECT DISTINCT property_type FROM clean_listings
