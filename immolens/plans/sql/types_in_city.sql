SELECT lower(trim(city, ' ')) AS city_key,
       list_sort(list(DISTINCT property_type)) AS property_types
FROM clean_listings GROUP BY 1
