SELECT * FROM clean_listings
