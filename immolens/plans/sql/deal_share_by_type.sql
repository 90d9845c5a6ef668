WITH c AS (
  SELECT property_type, count(*) FILTER (WHERE deal = 'louer') AS rent_count,
         count(*) FILTER (WHERE deal = 'vendre') AS sale_count
  FROM clean_listings GROUP BY property_type
)
SELECT property_type, rent_count, sale_count,
       CASE WHEN rent_count + sale_count > 0 THEN 100.0 * rent_count / (rent_count + sale_count) END AS rent_share,
       CASE WHEN rent_count + sale_count > 0 THEN 100.0 * sale_count / (rent_count + sale_count) END AS sale_share
FROM c
