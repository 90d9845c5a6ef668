SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY price, listing_id) AS INTEGER) AS position, listing_id, price
  FROM clean_listings
) WHERE position BETWEEN 21 AND 30
