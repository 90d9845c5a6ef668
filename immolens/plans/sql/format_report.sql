WITH t AS (
  SELECT property_type, avg(price) AS avg_price,
         count(*) FILTER (WHERE deal = 'louer') AS r, count(*) FILTER (WHERE deal = 'vendre') AS s
  FROM clean_listings GROUP BY property_type
)
SELECT property_type,
       format('{:,.2f}', avg_price) || 'MAD' AS avg_price_text,
       CASE WHEN r + s > 0 THEN format('{:.1f}', 100.0 * r / (r + s)) || '%' END AS rent_share_text,
       CASE WHEN r + s > 0 THEN format('{:.1f}', 100.0 * s / (r + s)) || '%' END AS sale_share_text
FROM t
