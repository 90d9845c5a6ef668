SELECT count(*) AS n, avg(price) AS avg_price, avg(area) AS avg_area, avg(bedrooms) AS avg_bedrooms
FROM clean_listings
