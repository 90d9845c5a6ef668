SELECT city, count(*) AS n, avg(price) AS avg_price FROM clean_listings GROUP BY city
