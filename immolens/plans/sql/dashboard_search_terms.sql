WITH typed AS (
  SELECT DISTINCT filter_id, unnest(string_split_regex(lower(search), '\s+')) AS word
  FROM dashboard_filters
), terms AS (
  SELECT word, count(*) AS n_searches FROM typed WHERE word <> '' GROUP BY word
), texts AS (
  SELECT listing_id, lower(concat_ws(' ', title,
           rtrim(rtrim(printf('%.10f', price), '0'), '.'), city, district, posted,
           rtrim(rtrim(printf('%.10f', bedrooms), '0'), '.'), rtrim(rtrim(printf('%.10f', bathrooms), '0'), '.'),
           CAST(area AS VARCHAR), deal, property_type)) AS hay
  FROM clean_listings
)
SELECT word, n_searches, count(listing_id) AS n_listings
FROM terms LEFT JOIN texts ON contains(hay, word)
GROUP BY word, n_searches
