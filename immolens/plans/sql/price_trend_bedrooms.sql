SELECT count(*) AS n, regr_slope(price, CAST(bedrooms AS DOUBLE)) AS slope,
       regr_intercept(price, CAST(bedrooms AS DOUBLE)) AS intercept
FROM clean_listings
