WITH fetches AS (
  SELECT *, CAST(date_trunc('month', scraped_at) AS DATE) AS month FROM parsed_adverts
), latest AS (
  SELECT * FROM fetches QUALIFY row_number() OVER (PARTITION BY month, advert_id ORDER BY scraped_at DESC) = 1
), months AS (
  SELECT month, city, property_type, deal, count(*) AS n, avg(price) AS avg_price
  FROM latest
  WHERE title IS NOT NULL AND price IS NOT NULL AND city IS NOT NULL AND district IS NOT NULL AND posted IS NOT NULL
    AND bedrooms IS NOT NULL AND bathrooms IS NOT NULL AND area IS NOT NULL AND url IS NOT NULL
    AND deal IS NOT NULL AND property_type IS NOT NULL
  GROUP BY month, city, property_type, deal
)
SELECT m.*, p.avg_price AS previous_avg_price
FROM months m LEFT JOIN months p
  ON p.city = m.city AND p.property_type = m.property_type AND p.deal = m.deal
 AND p.month = m.month - INTERVAL 1 MONTH
