SELECT city, property_type, count(*) AS n,
       CAST(CASE WHEN count(*) <= 9 THEN 2 ELSE least(5, floor(count(*) / 5)) END AS INTEGER) AS k
FROM clean_listings GROUP BY city, property_type
