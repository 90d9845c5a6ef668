SELECT r.request_id,
       coalesce(c.code, (SELECT CAST(count(*) AS INTEGER) FROM category_codes WHERE column_name = 'city')) AS city_code,
       coalesce(t.code, (SELECT CAST(count(*) AS INTEGER) FROM category_codes WHERE column_name = 'property_type')) AS type_code
FROM valuation_requests_once r
LEFT JOIN category_codes c ON c.column_name = 'city' AND c.label = r.city
LEFT JOIN category_codes t ON t.column_name = 'property_type' AND t.label = r.property_type
