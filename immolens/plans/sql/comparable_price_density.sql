WITH cmp AS (
  SELECT r.request_id, c.price
  FROM valuation_requests_once r JOIN clean_listings c
    ON c.city = r.city AND c.property_type = r.property_type
   AND c.area >= r.area - 20 AND c.area <= r.area + 20
), st AS (
  SELECT request_id, count(*) AS n, min(price) AS lo, max(price) AS hi,
         stddev_samp(price) * pow(count(*), -0.2) AS h
  FROM cmp GROUP BY request_id
  HAVING count(*) >= 2 AND stddev_samp(price) * pow(count(*), -0.2) > 0
), g AS (
  SELECT st.*, CAST(p.range AS INTEGER) AS point, lo + p.range * (hi - lo) / 199 AS price_at
  FROM st, range(200) p
), d AS (
  SELECT g.request_id, g.point, g.price_at, g.n, g.lo, g.hi, g.h,
         avg(exp(-((g.price_at - c.price) / g.h) * ((g.price_at - c.price) / g.h) / 2)) / (g.h * sqrt(2 * pi())) AS density
  FROM g JOIN cmp c USING (request_id)
  GROUP BY g.request_id, g.point, g.price_at, g.n, g.lo, g.hi, g.h
)
SELECT request_id, point, price_at, density, density * n * (hi - lo) / 15 AS scaled FROM d
