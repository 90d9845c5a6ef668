WITH st AS (
  SELECT city, property_type,
         CASE WHEN min(price) = max(price) THEN min(price) - 0.5 ELSE min(price) END AS lo,
         CASE WHEN min(price) = max(price) THEN max(price) + 0.5 ELSE max(price) END AS hi
  FROM clean_listings GROUP BY city, property_type
), w AS (SELECT *, (hi - lo) / 15 AS w FROM st),
b AS (
  SELECT c.city, c.property_type, c.price, w.lo, w.w,
         CAST(floor((c.price - w.lo) / w.w) AS INTEGER) + 1 AS g
  FROM clean_listings c JOIN w ON c.city = w.city AND c.property_type = w.property_type
), fixed AS (
  SELECT city, property_type,
         least(greatest(CASE WHEN price < lo + (g - 1) * w THEN g - 1
                             WHEN price >= lo + g * w AND g < 15 THEN g + 1 ELSE g END, 1), 15) AS bin
  FROM b
), counts AS (SELECT city, property_type, bin, count(*) AS cnt FROM fixed GROUP BY ALL)
SELECT w.city, w.property_type, CAST(p.bin AS INTEGER) AS bin,
       w.lo + (p.bin - 1) * w.w AS bin_low, w.lo + p.bin * w.w AS bin_high,
       coalesce(counts.cnt, 0) AS count
FROM w CROSS JOIN (SELECT range AS bin FROM range(1, 16)) p
LEFT JOIN counts ON counts.city = w.city AND counts.property_type = w.property_type AND counts.bin = p.bin
