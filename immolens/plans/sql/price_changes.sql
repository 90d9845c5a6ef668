WITH f AS (
  SELECT DISTINCT ON (advert_id, scraped_at) advert_id, scraped_at, price FROM parsed_adverts
), a AS (
  SELECT advert_id, count(*) AS fetches, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen,
         arg_min_null(price, scraped_at) AS first_price, arg_max_null(price, scraped_at) AS last_price
  FROM f GROUP BY advert_id HAVING count(*) > 1
)
SELECT advert_id, fetches, first_seen, last_seen, first_price, last_price,
       last_price - first_price AS change,
       CASE WHEN first_price > 0 THEN 100.0 * (last_price - first_price) / first_price END AS change_pct
FROM a
