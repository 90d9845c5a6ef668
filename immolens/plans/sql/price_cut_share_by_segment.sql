WITH first_price AS (
  SELECT advert_id, min(scraped_at) AS first_priced, arg_min(price, scraped_at) AS first_price
  FROM parsed_adverts WHERE price IS NOT NULL GROUP BY advert_id
)
SELECT city, property_type, count(*) AS n_refetched, count(*) FILTER (price < first_price) AS n_cut,
       100.0 * count(*) FILTER (price < first_price) / count(*) AS cut_share
FROM clean_listings JOIN first_price ON advert_id = listing_id AND first_priced < scraped_at
GROUP BY city, property_type
