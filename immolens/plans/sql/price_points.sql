SELECT listing_id, bedrooms, bathrooms, area, price FROM clean_listings
