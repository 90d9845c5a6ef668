SELECT count(*) AS n, regr_slope(price, CAST(bathrooms AS DOUBLE)) AS slope,
       regr_intercept(price, CAST(bathrooms AS DOUBLE)) AS intercept
FROM clean_listings
