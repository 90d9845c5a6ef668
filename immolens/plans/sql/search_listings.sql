WITH t AS (
  SELECT listing_id, title, lower(concat_ws(' ', title,
           rtrim(rtrim(printf('%.10f', price), '0'), '.'), city, district, posted,
           rtrim(rtrim(printf('%.10f', bedrooms), '0'), '.'), rtrim(rtrim(printf('%.10f', bathrooms), '0'), '.'),
           CAST(area AS VARCHAR), deal, property_type)) AS hay
  FROM clean_listings
)
SELECT listing_id, title FROM t WHERE contains(hay, 'villa') AND contains(hay, 'piscine')
