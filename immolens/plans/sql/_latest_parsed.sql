SELECT * FROM parsed_adverts
QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY scraped_at DESC) = 1
