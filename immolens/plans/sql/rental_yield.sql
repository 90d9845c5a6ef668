SELECT s.listing_id, s.price, count(r.listing_id) AS n_rents, avg(r.price) AS avg_rent,
       CASE WHEN s.price <> 0 THEN 100.0 * 12 * avg(r.price) / s.price END AS gross_yield
FROM clean_listings s LEFT JOIN clean_listings r
  ON r.deal = 'louer' AND r.city = s.city AND r.property_type = s.property_type
 AND abs(CAST(r.area AS BIGINT) - s.area) <= 20
WHERE s.deal = 'vendre'
GROUP BY s.listing_id, s.price
