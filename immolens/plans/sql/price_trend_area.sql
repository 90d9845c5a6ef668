SELECT count(*) AS n, regr_slope(price, CAST(area AS DOUBLE)) AS slope,
       regr_intercept(price, CAST(area AS DOUBLE)) AS intercept
FROM clean_listings
