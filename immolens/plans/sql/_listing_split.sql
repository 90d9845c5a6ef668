SELECT listing_id,
       CAST(CAST(('0x' || substr(md5('123:' || CAST(listing_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 AS INTEGER) AS bucket,
       CASE WHEN CAST(('0x' || substr(md5('123:' || CAST(listing_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 < 80
            THEN 'train' ELSE 'test' END AS split
FROM clean_listings
