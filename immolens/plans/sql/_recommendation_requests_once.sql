SELECT DISTINCT request_id, city, budget, min_bedrooms FROM recommendation_requests
