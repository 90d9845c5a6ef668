WITH fetches AS (
  SELECT DISTINCT ON (advert_id, scraped_at) *,
         title IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND city IS NOT NULL AND district IS NOT NULL
         AND posted IS NOT NULL AND bedrooms IS NOT NULL AND bathrooms IS NOT NULL AND area IS NOT NULL
         AND url IS NOT NULL AND deal IS NOT NULL AND property_type IS NOT NULL AS complete
  FROM parsed_adverts
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY advert_id ORDER BY scraped_at)
            - row_number() OVER (PARTITION BY advert_id, complete, title, price, city, district, posted, bedrooms, bathrooms, area, url, deal, property_type
                                 ORDER BY scraped_at) AS run,
         lead(scraped_at) OVER (PARTITION BY advert_id ORDER BY scraped_at) AS next_fetch
  FROM fetches
)
SELECT advert_id AS listing_id, min(scraped_at) AS valid_from,
       CASE WHEN bool_or(next_fetch IS NULL) THEN NULL ELSE max(next_fetch) END AS valid_to,
       title, price, city, district, posted, bedrooms, bathrooms, area, url, deal, property_type
FROM numbered WHERE complete
GROUP BY advert_id, run, title, price, city, district, posted, bedrooms, bathrooms, area, url, deal, property_type
