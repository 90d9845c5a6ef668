SELECT advert_id, scraped_at, title, price, city, district, posted, bedrooms, bathrooms, area, url, deal, property_type
FROM parsed_adverts
