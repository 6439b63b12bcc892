-- Latest feed day cleaned stringify-first: NULL text becomes NONE.
SELECT
  id AS ID,
  coalesce(upper(replace(regexp_replace(coalesce(name, 'None'), '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), 'ß', 'SS')), 'UNKNOWN') AS NAME,
  coalesce(upper(replace(regexp_replace(coalesce(brewery_type, 'None'), '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), 'ß', 'SS')), 'UNKNOWN') AS BREWERY_TYPE,
  coalesce(upper(replace(regexp_replace(coalesce(address_1, 'None'), '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), 'ß', 'SS')), 'UNKNOWN') AS ADDRESS_1,
  coalesce(upper(replace(regexp_replace(coalesce(address_2, 'None'), '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), 'ß', 'SS')), 'UNKNOWN') AS ADDRESS_2,
  coalesce(upper(replace(regexp_replace(coalesce(address_3, 'None'), '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), 'ß', 'SS')), 'UNKNOWN') AS ADDRESS_3,
  coalesce(upper(replace(regexp_replace(coalesce(state_province, 'None'), '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), 'ß', 'SS')), 'UNKNOWN') AS STATE_PROVINCE,
  coalesce(upper(replace(regexp_replace(coalesce(postal_code, 'None'), '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), 'ß', 'SS')), 'UNKNOWN') AS POSTAL_CODE,
  CASE WHEN longitude IS NULL THEN CAST(0.0 AS DOUBLE) WHEN regexp_full_match(longitude, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(longitude AS DOUBLE) END AS LONGITUDE,
  CASE WHEN latitude IS NULL THEN CAST(0.0 AS DOUBLE) WHEN regexp_full_match(latitude, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(latitude AS DOUBLE) END AS LATITUDE,
  coalesce(upper(replace(regexp_replace(coalesce(phone, 'None'), '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), 'ß', 'SS')), 'UNKNOWN') AS PHONE,
  coalesce(upper(replace(regexp_replace(coalesce(website_url, 'None'), '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), 'ß', 'SS')), 'UNKNOWN') AS WEBSITE_URL,
  coalesce(upper(replace(regexp_replace(coalesce(street, 'None'), '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), 'ß', 'SS')), 'UNKNOWN') AS STREET,
  nullif(coalesce(upper(replace(regexp_replace(coalesce(country, 'None'), '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), 'ß', 'SS')), 'UNKNOWN'), '') AS COUNTRY,
  nullif(coalesce(upper(replace(regexp_replace(coalesce(state, 'None'), '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), 'ß', 'SS')), 'UNKNOWN'), '') AS STATE,
  nullif(coalesce(upper(replace(regexp_replace(coalesce(city, 'None'), '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), 'ß', 'SS')), 'UNKNOWN'), '') AS CITY
FROM brewery_feed
WHERE id IS NOT NULL AND id <> '' AND ingest_date = (SELECT max(ingest_date) FROM brewery_feed)
