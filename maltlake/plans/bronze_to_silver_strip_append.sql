-- Current silver plus the latest feed day cleaned with whitespace stripping.
SELECT ID, NAME, BREWERY_TYPE, ADDRESS_1, ADDRESS_2, ADDRESS_3, STATE_PROVINCE, POSTAL_CODE, LONGITUDE, LATITUDE, PHONE, WEBSITE_URL, STREET, COUNTRY, STATE, CITY FROM brewery_current
UNION ALL
SELECT
  id AS ID,
  coalesce(upper(replace(regexp_replace(name, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), 'ß', 'SS')), 'UNKNOWN') AS NAME,
  coalesce(upper(replace(regexp_replace(brewery_type, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), 'ß', 'SS')), 'UNKNOWN') AS BREWERY_TYPE,
  coalesce(upper(replace(regexp_replace(address_1, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), 'ß', 'SS')), 'UNKNOWN') AS ADDRESS_1,
  coalesce(upper(replace(regexp_replace(address_2, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), 'ß', 'SS')), 'UNKNOWN') AS ADDRESS_2,
  coalesce(upper(replace(regexp_replace(address_3, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), 'ß', 'SS')), 'UNKNOWN') AS ADDRESS_3,
  coalesce(upper(replace(regexp_replace(state_province, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), 'ß', 'SS')), 'UNKNOWN') AS STATE_PROVINCE,
  coalesce(upper(replace(regexp_replace(postal_code, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), 'ß', 'SS')), 'UNKNOWN') AS POSTAL_CODE,
  CASE WHEN longitude IS NULL THEN CAST(0.0 AS FLOAT) WHEN regexp_full_match(longitude, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(longitude AS FLOAT) END AS LONGITUDE,
  CASE WHEN latitude IS NULL THEN CAST(0.0 AS FLOAT) WHEN regexp_full_match(latitude, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(latitude AS FLOAT) END AS LATITUDE,
  coalesce(upper(replace(regexp_replace(phone, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), 'ß', 'SS')), 'UNKNOWN') AS PHONE,
  coalesce(upper(replace(regexp_replace(website_url, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), 'ß', 'SS')), 'UNKNOWN') AS WEBSITE_URL,
  coalesce(upper(replace(regexp_replace(street, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), 'ß', 'SS')), 'UNKNOWN') AS STREET,
  nullif(coalesce(upper(replace(regexp_replace(country, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), 'ß', 'SS')), 'UNKNOWN'), '') AS COUNTRY,
  nullif(coalesce(upper(replace(regexp_replace(state, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), 'ß', 'SS')), 'UNKNOWN'), '') AS STATE,
  nullif(coalesce(upper(replace(regexp_replace(city, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), 'ß', 'SS')), 'UNKNOWN'), '') AS CITY
FROM brewery_feed
WHERE id IS NOT NULL AND id <> '' AND ingest_date = (SELECT max(ingest_date) FROM brewery_feed)
