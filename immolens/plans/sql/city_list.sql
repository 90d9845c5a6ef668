SELECT DISTINCT city FROM clean_listings
