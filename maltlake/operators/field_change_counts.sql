-- Cleaned fields changing between consecutive listed days of a brewery.
WITH silver AS (
  SELECT ingest_date AS INGEST_DATE, fetched_at,
  id AS ID,
  coalesce(upper(replace(trim(name, ' '), 'ß', 'SS')), 'UNKNOWN') AS NAME,
  coalesce(upper(replace(trim(brewery_type, ' '), 'ß', 'SS')), 'UNKNOWN') AS BREWERY_TYPE,
  coalesce(upper(replace(trim(address_1, ' '), 'ß', 'SS')), 'UNKNOWN') AS ADDRESS_1,
  coalesce(upper(replace(trim(address_2, ' '), 'ß', 'SS')), 'UNKNOWN') AS ADDRESS_2,
  coalesce(upper(replace(trim(address_3, ' '), 'ß', 'SS')), 'UNKNOWN') AS ADDRESS_3,
  coalesce(upper(replace(trim(state_province, ' '), 'ß', 'SS')), 'UNKNOWN') AS STATE_PROVINCE,
  coalesce(upper(replace(trim(postal_code, ' '), 'ß', 'SS')), 'UNKNOWN') AS POSTAL_CODE,
  CASE WHEN longitude IS NULL THEN CAST(0.0 AS FLOAT) WHEN regexp_full_match(longitude, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(longitude AS FLOAT) END AS LONGITUDE,
  CASE WHEN latitude IS NULL THEN CAST(0.0 AS FLOAT) WHEN regexp_full_match(latitude, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(latitude AS FLOAT) END AS LATITUDE,
  coalesce(upper(replace(trim(phone, ' '), 'ß', 'SS')), 'UNKNOWN') AS PHONE,
  coalesce(upper(replace(trim(website_url, ' '), 'ß', 'SS')), 'UNKNOWN') AS WEBSITE_URL,
  coalesce(upper(replace(trim(street, ' '), 'ß', 'SS')), 'UNKNOWN') AS STREET,
  nullif(coalesce(upper(replace(trim(country, ' '), 'ß', 'SS')), 'UNKNOWN'), '') AS COUNTRY,
  nullif(coalesce(upper(replace(trim(state, ' '), 'ß', 'SS')), 'UNKNOWN'), '') AS STATE,
  nullif(coalesce(upper(replace(trim(city, ' '), 'ß', 'SS')), 'UNKNOWN'), '') AS CITY
  FROM brewery_feed WHERE id IS NOT NULL AND id <> ''
),
recs AS (SELECT DISTINCT INGEST_DATE, ID, NAME, BREWERY_TYPE, ADDRESS_1, ADDRESS_2, ADDRESS_3, STATE_PROVINCE, POSTAL_CODE, LONGITUDE, LATITUDE, PHONE, WEBSITE_URL, STREET, COUNTRY, STATE, CITY FROM silver),
one AS (
  SELECT * FROM recs QUALIFY count(*) OVER (PARTITION BY ID, INGEST_DATE) = 1
),
pairs AS (
  SELECT *, lag(NAME) OVER w AS p_NAME, lag(BREWERY_TYPE) OVER w AS p_BREWERY_TYPE, lag(ADDRESS_1) OVER w AS p_ADDRESS_1, lag(ADDRESS_2) OVER w AS p_ADDRESS_2, lag(ADDRESS_3) OVER w AS p_ADDRESS_3, lag(STATE_PROVINCE) OVER w AS p_STATE_PROVINCE, lag(POSTAL_CODE) OVER w AS p_POSTAL_CODE, lag(LONGITUDE) OVER w AS p_LONGITUDE, lag(LATITUDE) OVER w AS p_LATITUDE, lag(PHONE) OVER w AS p_PHONE, lag(WEBSITE_URL) OVER w AS p_WEBSITE_URL, lag(STREET) OVER w AS p_STREET, lag(COUNTRY) OVER w AS p_COUNTRY, lag(STATE) OVER w AS p_STATE, lag(CITY) OVER w AS p_CITY, lag(INGEST_DATE) OVER w AS p_day
  FROM one WINDOW w AS (PARTITION BY ID ORDER BY INGEST_DATE)
),
ch AS (
  SELECT ID, 'NAME' AS FIELD FROM pairs WHERE p_day IS NOT NULL AND NAME IS DISTINCT FROM p_NAME
  UNION ALL
  SELECT ID, 'BREWERY_TYPE' AS FIELD FROM pairs WHERE p_day IS NOT NULL AND BREWERY_TYPE IS DISTINCT FROM p_BREWERY_TYPE
  UNION ALL
  SELECT ID, 'ADDRESS_1' AS FIELD FROM pairs WHERE p_day IS NOT NULL AND ADDRESS_1 IS DISTINCT FROM p_ADDRESS_1
  UNION ALL
  SELECT ID, 'ADDRESS_2' AS FIELD FROM pairs WHERE p_day IS NOT NULL AND ADDRESS_2 IS DISTINCT FROM p_ADDRESS_2
  UNION ALL
  SELECT ID, 'ADDRESS_3' AS FIELD FROM pairs WHERE p_day IS NOT NULL AND ADDRESS_3 IS DISTINCT FROM p_ADDRESS_3
  UNION ALL
  SELECT ID, 'STATE_PROVINCE' AS FIELD FROM pairs WHERE p_day IS NOT NULL AND STATE_PROVINCE IS DISTINCT FROM p_STATE_PROVINCE
  UNION ALL
  SELECT ID, 'POSTAL_CODE' AS FIELD FROM pairs WHERE p_day IS NOT NULL AND POSTAL_CODE IS DISTINCT FROM p_POSTAL_CODE
  UNION ALL
  SELECT ID, 'LONGITUDE' AS FIELD FROM pairs WHERE p_day IS NOT NULL AND LONGITUDE IS DISTINCT FROM p_LONGITUDE
  UNION ALL
  SELECT ID, 'LATITUDE' AS FIELD FROM pairs WHERE p_day IS NOT NULL AND LATITUDE IS DISTINCT FROM p_LATITUDE
  UNION ALL
  SELECT ID, 'PHONE' AS FIELD FROM pairs WHERE p_day IS NOT NULL AND PHONE IS DISTINCT FROM p_PHONE
  UNION ALL
  SELECT ID, 'WEBSITE_URL' AS FIELD FROM pairs WHERE p_day IS NOT NULL AND WEBSITE_URL IS DISTINCT FROM p_WEBSITE_URL
  UNION ALL
  SELECT ID, 'STREET' AS FIELD FROM pairs WHERE p_day IS NOT NULL AND STREET IS DISTINCT FROM p_STREET
  UNION ALL
  SELECT ID, 'COUNTRY' AS FIELD FROM pairs WHERE p_day IS NOT NULL AND COUNTRY IS DISTINCT FROM p_COUNTRY
  UNION ALL
  SELECT ID, 'STATE' AS FIELD FROM pairs WHERE p_day IS NOT NULL AND STATE IS DISTINCT FROM p_STATE
  UNION ALL
  SELECT ID, 'CITY' AS FIELD FROM pairs WHERE p_day IS NOT NULL AND CITY IS DISTINCT FROM p_CITY
)
SELECT FIELD, count(*) AS CHANGES, count(DISTINCT ID) AS BREWERIES FROM ch GROUP BY FIELD
