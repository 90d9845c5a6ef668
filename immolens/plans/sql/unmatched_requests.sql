SELECT r.request_id, r.city, r.property_type,
       (SELECT array_to_string(list_sort(list(DISTINCT property_type)), ', ') FROM clean_listings) AS available_types
FROM valuation_requests_once r
WHERE NOT EXISTS (SELECT 1 FROM clean_listings c WHERE c.city = r.city AND c.property_type = r.property_type)
