WITH shares AS (
  SELECT property_type,
         count(*) FILTER (WHERE deal = 'louer') AS r, count(*) FILTER (WHERE deal = 'vendre') AS s
  FROM clean_listings GROUP BY property_type
)
SELECT 'avg_price_by_type' AS metric, property_type AS grp, avg(price) AS value FROM clean_listings GROUP BY property_type
UNION ALL SELECT 'avg_price_by_deal', deal, avg(price) FROM clean_listings GROUP BY deal
UNION ALL SELECT 'avg_price_by_city', city, avg(price) FROM clean_listings GROUP BY city
UNION ALL SELECT 'rent_share_by_type', property_type, CASE WHEN r + s > 0 THEN 100.0 * r / (r + s) END FROM shares
UNION ALL SELECT 'sale_share_by_type', property_type, CASE WHEN r + s > 0 THEN 100.0 * s / (r + s) END FROM shares
UNION ALL SELECT 'trend_slope', 'bedrooms', regr_slope(price, bedrooms) FROM clean_listings
UNION ALL SELECT 'trend_intercept', 'bedrooms', regr_intercept(price, bedrooms) FROM clean_listings
UNION ALL SELECT 'trend_slope', 'bathrooms', regr_slope(price, bathrooms) FROM clean_listings
UNION ALL SELECT 'trend_intercept', 'bathrooms', regr_intercept(price, bathrooms) FROM clean_listings
UNION ALL SELECT 'trend_slope', 'area', regr_slope(price, CAST(area AS DOUBLE)) FROM clean_listings
UNION ALL SELECT 'trend_intercept', 'area', regr_intercept(price, CAST(area AS DOUBLE)) FROM clean_listings
