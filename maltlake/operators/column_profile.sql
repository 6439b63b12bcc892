-- Profile of every raw field.
SELECT 'id' AS COLUMN_NAME, count(*) FILTER (WHERE id IS NULL) AS NULLS, count(*) FILTER (WHERE id = '') AS EMPTY,
  count(*) FILTER (WHERE regexp_full_match(id, '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+')) AS BLANK,
  count(*) FILTER (WHERE regexp_matches(id, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]$')) AS PADDED,
  count(*) FILTER (WHERE length(id) > 255) AS LONG, CAST(max(length(id)) AS INTEGER) AS MAX_LENGTH,
  count(DISTINCT id) AS DISTINCT_VALUES FROM brewery_feed
UNION ALL
SELECT 'name' AS COLUMN_NAME, count(*) FILTER (WHERE name IS NULL) AS NULLS, count(*) FILTER (WHERE name = '') AS EMPTY,
  count(*) FILTER (WHERE regexp_full_match(name, '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+')) AS BLANK,
  count(*) FILTER (WHERE regexp_matches(name, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]$')) AS PADDED,
  count(*) FILTER (WHERE length(name) > 255) AS LONG, CAST(max(length(name)) AS INTEGER) AS MAX_LENGTH,
  count(DISTINCT name) AS DISTINCT_VALUES FROM brewery_feed
UNION ALL
SELECT 'brewery_type' AS COLUMN_NAME, count(*) FILTER (WHERE brewery_type IS NULL) AS NULLS, count(*) FILTER (WHERE brewery_type = '') AS EMPTY,
  count(*) FILTER (WHERE regexp_full_match(brewery_type, '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+')) AS BLANK,
  count(*) FILTER (WHERE regexp_matches(brewery_type, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]$')) AS PADDED,
  count(*) FILTER (WHERE length(brewery_type) > 255) AS LONG, CAST(max(length(brewery_type)) AS INTEGER) AS MAX_LENGTH,
  count(DISTINCT brewery_type) AS DISTINCT_VALUES FROM brewery_feed
UNION ALL
SELECT 'address_1' AS COLUMN_NAME, count(*) FILTER (WHERE address_1 IS NULL) AS NULLS, count(*) FILTER (WHERE address_1 = '') AS EMPTY,
  count(*) FILTER (WHERE regexp_full_match(address_1, '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+')) AS BLANK,
  count(*) FILTER (WHERE regexp_matches(address_1, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]$')) AS PADDED,
  count(*) FILTER (WHERE length(address_1) > 255) AS LONG, CAST(max(length(address_1)) AS INTEGER) AS MAX_LENGTH,
  count(DISTINCT address_1) AS DISTINCT_VALUES FROM brewery_feed
UNION ALL
SELECT 'address_2' AS COLUMN_NAME, count(*) FILTER (WHERE address_2 IS NULL) AS NULLS, count(*) FILTER (WHERE address_2 = '') AS EMPTY,
  count(*) FILTER (WHERE regexp_full_match(address_2, '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+')) AS BLANK,
  count(*) FILTER (WHERE regexp_matches(address_2, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]$')) AS PADDED,
  count(*) FILTER (WHERE length(address_2) > 255) AS LONG, CAST(max(length(address_2)) AS INTEGER) AS MAX_LENGTH,
  count(DISTINCT address_2) AS DISTINCT_VALUES FROM brewery_feed
UNION ALL
SELECT 'address_3' AS COLUMN_NAME, count(*) FILTER (WHERE address_3 IS NULL) AS NULLS, count(*) FILTER (WHERE address_3 = '') AS EMPTY,
  count(*) FILTER (WHERE regexp_full_match(address_3, '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+')) AS BLANK,
  count(*) FILTER (WHERE regexp_matches(address_3, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]$')) AS PADDED,
  count(*) FILTER (WHERE length(address_3) > 255) AS LONG, CAST(max(length(address_3)) AS INTEGER) AS MAX_LENGTH,
  count(DISTINCT address_3) AS DISTINCT_VALUES FROM brewery_feed
UNION ALL
SELECT 'city' AS COLUMN_NAME, count(*) FILTER (WHERE city IS NULL) AS NULLS, count(*) FILTER (WHERE city = '') AS EMPTY,
  count(*) FILTER (WHERE regexp_full_match(city, '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+')) AS BLANK,
  count(*) FILTER (WHERE regexp_matches(city, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]$')) AS PADDED,
  count(*) FILTER (WHERE length(city) > 255) AS LONG, CAST(max(length(city)) AS INTEGER) AS MAX_LENGTH,
  count(DISTINCT city) AS DISTINCT_VALUES FROM brewery_feed
UNION ALL
SELECT 'state_province' AS COLUMN_NAME, count(*) FILTER (WHERE state_province IS NULL) AS NULLS, count(*) FILTER (WHERE state_province = '') AS EMPTY,
  count(*) FILTER (WHERE regexp_full_match(state_province, '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+')) AS BLANK,
  count(*) FILTER (WHERE regexp_matches(state_province, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]$')) AS PADDED,
  count(*) FILTER (WHERE length(state_province) > 255) AS LONG, CAST(max(length(state_province)) AS INTEGER) AS MAX_LENGTH,
  count(DISTINCT state_province) AS DISTINCT_VALUES FROM brewery_feed
UNION ALL
SELECT 'postal_code' AS COLUMN_NAME, count(*) FILTER (WHERE postal_code IS NULL) AS NULLS, count(*) FILTER (WHERE postal_code = '') AS EMPTY,
  count(*) FILTER (WHERE regexp_full_match(postal_code, '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+')) AS BLANK,
  count(*) FILTER (WHERE regexp_matches(postal_code, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]$')) AS PADDED,
  count(*) FILTER (WHERE length(postal_code) > 255) AS LONG, CAST(max(length(postal_code)) AS INTEGER) AS MAX_LENGTH,
  count(DISTINCT postal_code) AS DISTINCT_VALUES FROM brewery_feed
UNION ALL
SELECT 'country' AS COLUMN_NAME, count(*) FILTER (WHERE country IS NULL) AS NULLS, count(*) FILTER (WHERE country = '') AS EMPTY,
  count(*) FILTER (WHERE regexp_full_match(country, '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+')) AS BLANK,
  count(*) FILTER (WHERE regexp_matches(country, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]$')) AS PADDED,
  count(*) FILTER (WHERE length(country) > 255) AS LONG, CAST(max(length(country)) AS INTEGER) AS MAX_LENGTH,
  count(DISTINCT country) AS DISTINCT_VALUES FROM brewery_feed
UNION ALL
SELECT 'longitude' AS COLUMN_NAME, count(*) FILTER (WHERE longitude IS NULL) AS NULLS, count(*) FILTER (WHERE longitude = '') AS EMPTY,
  count(*) FILTER (WHERE regexp_full_match(longitude, '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+')) AS BLANK,
  count(*) FILTER (WHERE regexp_matches(longitude, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]$')) AS PADDED,
  count(*) FILTER (WHERE length(longitude) > 255) AS LONG, CAST(max(length(longitude)) AS INTEGER) AS MAX_LENGTH,
  count(DISTINCT longitude) AS DISTINCT_VALUES FROM brewery_feed
UNION ALL
SELECT 'latitude' AS COLUMN_NAME, count(*) FILTER (WHERE latitude IS NULL) AS NULLS, count(*) FILTER (WHERE latitude = '') AS EMPTY,
  count(*) FILTER (WHERE regexp_full_match(latitude, '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+')) AS BLANK,
  count(*) FILTER (WHERE regexp_matches(latitude, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]$')) AS PADDED,
  count(*) FILTER (WHERE length(latitude) > 255) AS LONG, CAST(max(length(latitude)) AS INTEGER) AS MAX_LENGTH,
  count(DISTINCT latitude) AS DISTINCT_VALUES FROM brewery_feed
UNION ALL
SELECT 'phone' AS COLUMN_NAME, count(*) FILTER (WHERE phone IS NULL) AS NULLS, count(*) FILTER (WHERE phone = '') AS EMPTY,
  count(*) FILTER (WHERE regexp_full_match(phone, '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+')) AS BLANK,
  count(*) FILTER (WHERE regexp_matches(phone, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]$')) AS PADDED,
  count(*) FILTER (WHERE length(phone) > 255) AS LONG, CAST(max(length(phone)) AS INTEGER) AS MAX_LENGTH,
  count(DISTINCT phone) AS DISTINCT_VALUES FROM brewery_feed
UNION ALL
SELECT 'website_url' AS COLUMN_NAME, count(*) FILTER (WHERE website_url IS NULL) AS NULLS, count(*) FILTER (WHERE website_url = '') AS EMPTY,
  count(*) FILTER (WHERE regexp_full_match(website_url, '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+')) AS BLANK,
  count(*) FILTER (WHERE regexp_matches(website_url, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]$')) AS PADDED,
  count(*) FILTER (WHERE length(website_url) > 255) AS LONG, CAST(max(length(website_url)) AS INTEGER) AS MAX_LENGTH,
  count(DISTINCT website_url) AS DISTINCT_VALUES FROM brewery_feed
UNION ALL
SELECT 'state' AS COLUMN_NAME, count(*) FILTER (WHERE state IS NULL) AS NULLS, count(*) FILTER (WHERE state = '') AS EMPTY,
  count(*) FILTER (WHERE regexp_full_match(state, '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+')) AS BLANK,
  count(*) FILTER (WHERE regexp_matches(state, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]$')) AS PADDED,
  count(*) FILTER (WHERE length(state) > 255) AS LONG, CAST(max(length(state)) AS INTEGER) AS MAX_LENGTH,
  count(DISTINCT state) AS DISTINCT_VALUES FROM brewery_feed
UNION ALL
SELECT 'street' AS COLUMN_NAME, count(*) FILTER (WHERE street IS NULL) AS NULLS, count(*) FILTER (WHERE street = '') AS EMPTY,
  count(*) FILTER (WHERE regexp_full_match(street, '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+')) AS BLANK,
  count(*) FILTER (WHERE regexp_matches(street, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]$')) AS PADDED,
  count(*) FILTER (WHERE length(street) > 255) AS LONG, CAST(max(length(street)) AS INTEGER) AS MAX_LENGTH,
  count(DISTINCT street) AS DISTINCT_VALUES FROM brewery_feed
