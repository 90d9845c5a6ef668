SELECT deal, avg(price) AS avg_price FROM clean_listings GROUP BY deal
