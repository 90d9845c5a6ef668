SELECT listing_id, bucket, split FROM listing_split
