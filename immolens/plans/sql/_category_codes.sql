SELECT column_name, label, count,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, label COLLATE "binary") - 1 AS INTEGER) AS code
FROM (
  SELECT 'city' AS column_name, city AS label, count(*) AS count FROM clean_listings GROUP BY city
  UNION ALL SELECT 'district', district, count(*) FROM clean_listings GROUP BY district
  UNION ALL SELECT 'deal', deal, count(*) FROM clean_listings GROUP BY deal
  UNION ALL SELECT 'property_type', property_type, count(*) FROM clean_listings GROUP BY property_type
)
