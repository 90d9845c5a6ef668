SELECT l.listing_id,
       [CAST(l.area AS DOUBLE), CAST(c.code AS DOUBLE), CAST(t.code AS DOUBLE)] AS features3,
       [CAST(l.area AS DOUBLE), l.bedrooms, l.bathrooms, CAST(c.code AS DOUBLE), CAST(t.code AS DOUBLE)] AS features5
FROM clean_listings l
JOIN category_codes c ON c.column_name = 'city' AND c.label = l.city
JOIN category_codes t ON t.column_name = 'property_type' AND t.label = l.property_type
