WITH cmp AS (
  SELECT r.request_id, c.price
  FROM valuation_requests_once r JOIN clean_listings c
    ON c.city = r.city AND c.property_type = r.property_type
   AND c.area >= r.area - 20 AND c.area <= r.area + 20
), st AS (
  SELECT request_id,
         CASE WHEN min(price) = max(price) THEN min(price) - 0.5 ELSE min(price) END AS lo,
         CASE WHEN min(price) = max(price) THEN max(price) + 0.5 ELSE max(price) END AS hi
  FROM cmp GROUP BY request_id
), w AS (SELECT *, (hi - lo) / 15 AS w FROM st),
b AS (
  SELECT cmp.request_id, cmp.price, w.lo, w.w, CAST(floor((cmp.price - w.lo) / w.w) AS INTEGER) + 1 AS g
  FROM cmp JOIN w USING (request_id)
), fixed AS (
  SELECT request_id,
         least(greatest(CASE WHEN price < lo + (g - 1) * w THEN g - 1
                             WHEN price >= lo + g * w AND g < 15 THEN g + 1 ELSE g END, 1), 15) AS bin
  FROM b
), counts AS (SELECT request_id, bin, count(*) AS cnt FROM fixed GROUP BY ALL)
SELECT w.request_id, CAST(p.bin AS INTEGER) AS bin, w.lo + (p.bin - 1) * w.w AS bin_low,
       w.lo + p.bin * w.w AS bin_high, coalesce(counts.cnt, 0) AS count
FROM w CROSS JOIN (SELECT range AS bin FROM range(1, 16)) p
LEFT JOIN counts ON counts.request_id = w.request_id AND counts.bin = p.bin
