SELECT advert_id AS listing_id, scraped_at, title, price, city, district, posted,
       bedrooms, bathrooms, area, url, deal, property_type
FROM latest_parsed
WHERE title IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND city IS NOT NULL
  AND district IS NOT NULL AND posted IS NOT NULL AND bedrooms IS NOT NULL AND NOT isnan(bedrooms)
  AND bathrooms IS NOT NULL AND NOT isnan(bathrooms) AND area IS NOT NULL AND url IS NOT NULL
  AND deal IS NOT NULL AND property_type IS NOT NULL
