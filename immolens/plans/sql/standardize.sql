WITH f AS (
  SELECT l.listing_id, l.city, l.property_type,
         CAST(l.area AS DOUBLE) AS f0, l.bedrooms AS f1, l.bathrooms AS f2,
         CAST(c.code AS DOUBLE) AS f3, CAST(t.code AS DOUBLE) AS f4
  FROM clean_listings l
  JOIN category_codes c ON c.column_name = 'city' AND c.label = l.city
  JOIN category_codes t ON t.column_name = 'property_type' AND t.label = l.property_type
), m AS (
  SELECT city, property_type,
         avg(f0) AS m0, stddev_samp(f0) AS s0, avg(f1) AS m1, stddev_samp(f1) AS s1,
         avg(f2) AS m2, stddev_samp(f2) AS s2, avg(f3) AS m3, stddev_samp(f3) AS s3,
         avg(f4) AS m4, stddev_samp(f4) AS s4
  FROM f GROUP BY city, property_type
)
SELECT listing_id, [
  CASE WHEN coalesce(s0, 0) = 0 THEN 0.0 ELSE (f0 - m0) / s0 END,
  CASE WHEN coalesce(s1, 0) = 0 THEN 0.0 ELSE (f1 - m1) / s1 END,
  CASE WHEN coalesce(s2, 0) = 0 THEN 0.0 ELSE (f2 - m2) / s2 END,
  CASE WHEN coalesce(s3, 0) = 0 THEN 0.0 ELSE (f3 - m3) / s3 END,
  CASE WHEN coalesce(s4, 0) = 0 THEN 0.0 ELSE (f4 - m4) / s4 END] AS z
FROM f JOIN m USING (city, property_type)
