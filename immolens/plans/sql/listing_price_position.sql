SELECT l.listing_id, l.price, count(o.listing_id) AS n_comparables, avg(o.price) AS avg_comparable_price,
       count(*) FILTER (o.price < l.price) AS n_cheaper, count(*) FILTER (o.price = l.price) AS n_same
FROM clean_listings l LEFT JOIN clean_listings o
  ON o.city = l.city AND o.property_type = l.property_type AND o.deal = l.deal
 AND abs(CAST(o.area AS BIGINT) - l.area) <= 20 AND o.listing_id <> l.listing_id
GROUP BY l.listing_id, l.price
