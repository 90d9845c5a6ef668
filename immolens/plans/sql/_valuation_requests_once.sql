SELECT DISTINCT request_id, city, property_type, area, bedrooms, bathrooms FROM valuation_requests
