WITH s AS (
  SELECT c.city, c.property_type, c.price, p.split FROM clean_listings c JOIN listing_split p USING (listing_id)
), m AS (
  SELECT city, property_type, count(*) FILTER (WHERE split = 'train') AS n_train,
         count(*) FILTER (WHERE split = 'test') AS n_test,
         avg(price) FILTER (WHERE split = 'train') AS mean_train
  FROM s GROUP BY city, property_type
), e AS (
  SELECT s.city, s.property_type, avg((s.price - m.mean_train) * (s.price - m.mean_train)) AS mse
  FROM s JOIN m USING (city, property_type) WHERE s.split = 'test' GROUP BY s.city, s.property_type
)
SELECT m.city, m.property_type, n_train, n_test,
       CASE WHEN n_train > 0 AND n_test > 0 THEN sqrt(mse) END AS rmse
FROM m LEFT JOIN e USING (city, property_type)
