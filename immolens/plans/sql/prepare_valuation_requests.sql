SELECT request_id, city, property_type, area, bedrooms, bathrooms,
       CASE WHEN city IS NULL OR property_type IS NULL OR area IS NULL OR isnan(area) OR NOT (area > 0) THEN 'invalid'
            WHEN bedrooms IS NULL OR isnan(bedrooms) OR bathrooms IS NULL OR isnan(bathrooms) THEN 'short'
            ELSE 'full' END AS status
FROM valuation_requests_once
