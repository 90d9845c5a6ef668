SELECT f.filter_id, f.sort_by, f.ascending, f.page, f.page_size,
       c.listing_id, c.price, c.area, c.bedrooms, c.bathrooms, c.city, c.district, c.posted, c.title
FROM dashboard_filters f
JOIN clean_listings c
  ON (f.city IS NULL OR c.city = f.city)
 AND (f.property_type IS NULL OR c.property_type = f.property_type)
 AND (f.min_price IS NULL OR isnan(f.min_price) OR f.min_price = 0 OR c.price >= f.min_price)
 AND (f.max_price IS NULL OR isnan(f.max_price) OR f.max_price = 0 OR c.price <= f.max_price)
WHERE len(list_filter(
        list_filter(string_split_regex(lower(coalesce(f.search, '')), '\s+'), lambda w: w <> ''),
        lambda w: NOT contains(lower(concat_ws(' ', c.title,
           rtrim(rtrim(printf('%.10f', c.price), '0'), '.'), c.city, c.district, c.posted,
           rtrim(rtrim(printf('%.10f', c.bedrooms), '0'), '.'), rtrim(rtrim(printf('%.10f', c.bathrooms), '0'), '.'),
           CAST(c.area AS VARCHAR), c.deal, c.property_type)), w))) = 0
