SELECT DISTINCT advert_id, scraped_at,
       list_sort(list_filter([
         CASE WHEN area IS NULL THEN 'area' END,
         CASE WHEN bathrooms IS NULL OR isnan(bathrooms) THEN 'bathrooms' END,
         CASE WHEN bedrooms IS NULL OR isnan(bedrooms) THEN 'bedrooms' END,
         CASE WHEN city IS NULL THEN 'city' END,
         CASE WHEN deal IS NULL THEN 'deal' END,
         CASE WHEN district IS NULL THEN 'district' END,
         CASE WHEN posted IS NULL THEN 'posted' END,
         CASE WHEN price IS NULL OR isnan(price) THEN 'price' END,
         CASE WHEN property_type IS NULL THEN 'property_type' END,
         CASE WHEN title IS NULL THEN 'title' END,
         CASE WHEN url IS NULL THEN 'url' END], lambda x: x IS NOT NULL)) AS reasons,
       raw_price, raw_area, raw_bedrooms, raw_bathrooms
FROM parsed_adverts
WHERE title IS NULL OR price IS NULL OR isnan(price) OR city IS NULL OR district IS NULL OR posted IS NULL
   OR bedrooms IS NULL OR isnan(bedrooms) OR bathrooms IS NULL OR isnan(bathrooms) OR area IS NULL
   OR url IS NULL OR deal IS NULL OR property_type IS NULL
