-- First and last day, days, rows and versions per id.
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
v AS (SELECT ID, count(*) AS VERSIONS FROM (SELECT DISTINCT ID, NAME, BREWERY_TYPE, ADDRESS_1, ADDRESS_2, ADDRESS_3, STATE_PROVINCE, POSTAL_CODE, LONGITUDE, LATITUDE, PHONE, WEBSITE_URL, STREET, COUNTRY, STATE, CITY FROM silver) GROUP BY ID)
SELECT s.ID, min(INGEST_DATE) AS FIRST_SEEN, max(INGEST_DATE) AS LAST_SEEN, count(DISTINCT INGEST_DATE) AS DAYS_PRESENT,
       count(*) AS ROWS, any_value(v.VERSIONS) AS VERSIONS
FROM silver s JOIN v USING (ID) GROUP BY s.ID
