WITH pts AS (
  SELECT 'bedrooms' AS feature, bedrooms AS x, price FROM clean_listings
  UNION ALL SELECT 'bathrooms', bathrooms, price FROM clean_listings
  UNION ALL SELECT 'area', CAST(area AS DOUBLE), price FROM clean_listings
), s AS (
  SELECT feature, count(*) AS n, avg(x) AS mx, avg(price) AS my, min(x) AS lo, max(x) AS hi,
         regr_sxx(price, x) AS sxx, regr_sxy(price, x) AS sxy, regr_syy(price, x) AS syy
  FROM pts GROUP BY feature
), g AS (
  SELECT s.*, p.point,
         lo + p.point * (hi - lo) / 99 AS x,
         CASE WHEN sxx <> 0 THEN sxy / sxx END AS slope
  FROM s, (SELECT CAST(range AS INTEGER) AS point FROM range(100)) p
), f AS (
  SELECT *, my - slope * mx + slope * x AS fit,
         CASE WHEN n >= 3 AND sxx <> 0 THEN 1.96 * sqrt(greatest(0, (syy - sxy * sxy / sxx) / (n - 2)))
              * sqrt(1.0 / n + (x - mx) * (x - mx) / sxx) END AS half
  FROM g
)
SELECT feature, point, x, fit, fit - half AS lower, fit + half AS upper FROM f
