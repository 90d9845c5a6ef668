WITH kept AS (
  SELECT advert_id AS listing_id, city, property_type, price, area, bedrooms, bathrooms
  FROM latest_parsed
  WHERE price IS NOT NULL AND NOT isnan(price) AND city IS NOT NULL AND property_type IS NOT NULL
), means AS (
  SELECT city, property_type, avg(area) AS ma, avg(bedrooms) AS mb, avg(bathrooms) AS mba
  FROM kept GROUP BY city, property_type
)
SELECT listing_id, k.city, k.property_type, price,
       coalesce(area, CAST(trunc(ma) AS INTEGER)) AS area,
       coalesce(bedrooms, mb) AS bedrooms,
       coalesce(bathrooms, mba) AS bathrooms
FROM kept k JOIN means m ON k.city = m.city AND k.property_type = m.property_type
