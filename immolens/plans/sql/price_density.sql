WITH st AS (
  SELECT city, property_type, count(*) AS n, min(price) AS lo, max(price) AS hi,
         stddev_samp(price) * pow(count(*), -0.2) AS h
  FROM clean_listings GROUP BY city, property_type
  HAVING count(*) >= 2 AND stddev_samp(price) * pow(count(*), -0.2) > 0
), g AS (
  SELECT st.*, CAST(p.range AS INTEGER) AS point, lo + p.range * (hi - lo) / 199 AS price_at
  FROM st, range(200) p
), d AS (
  SELECT g.city, g.property_type, g.point, g.price_at, g.n, g.lo, g.hi,
         avg(exp(-((g.price_at - c.price) / g.h) * ((g.price_at - c.price) / g.h) / 2)) / (g.h * sqrt(2 * pi())) AS density
  FROM g JOIN clean_listings c ON c.city = g.city AND c.property_type = g.property_type
  GROUP BY g.city, g.property_type, g.point, g.price_at, g.n, g.lo, g.hi, g.h
)
SELECT city, property_type, point, price_at, density, density * n * (hi - lo) / 15 AS scaled FROM d
