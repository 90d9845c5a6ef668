SELECT f.filter_id, count(k.listing_id) AS n, avg(k.price) AS avg_price, avg(k.area) AS avg_area,
       avg(k.bedrooms) AS avg_bedrooms
FROM dashboard_filters f LEFT JOIN dashboard_kept k ON k.filter_id = f.filter_id
GROUP BY f.filter_id
