-- Validity intervals per id and record.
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
days AS (
  SELECT INGEST_DATE, row_number() OVER (ORDER BY INGEST_DATE) AS DAY_INDEX,
         lead(INGEST_DATE) OVER (ORDER BY INGEST_DATE) AS NEXT_DAY, lag(INGEST_DATE) OVER (ORDER BY INGEST_DATE) AS PREVIOUS_DAY
  FROM (SELECT DISTINCT ingest_date AS INGEST_DATE FROM brewery_feed)
),
r AS (SELECT DISTINCT s.ID, s.NAME, s.BREWERY_TYPE, s.ADDRESS_1, s.ADDRESS_2, s.ADDRESS_3, s.STATE_PROVINCE, s.POSTAL_CODE, s.LONGITUDE, s.LATITUDE, s.PHONE, s.WEBSITE_URL, s.STREET, s.COUNTRY, s.STATE, s.CITY, d.DAY_INDEX FROM silver s JOIN days d USING (INGEST_DATE)),
g AS (SELECT *, DAY_INDEX - row_number() OVER (PARTITION BY ID, NAME, BREWERY_TYPE, ADDRESS_1, ADDRESS_2, ADDRESS_3, STATE_PROVINCE, POSTAL_CODE, LONGITUDE, LATITUDE, PHONE, WEBSITE_URL, STREET, COUNTRY, STATE, CITY ORDER BY DAY_INDEX) AS grp FROM r),
runs AS (SELECT ID, NAME, BREWERY_TYPE, ADDRESS_1, ADDRESS_2, ADDRESS_3, STATE_PROVINCE, POSTAL_CODE, LONGITUDE, LATITUDE, PHONE, WEBSITE_URL, STREET, COUNTRY, STATE, CITY, min(DAY_INDEX) AS f, max(DAY_INDEX) AS l FROM g GROUP BY ID, NAME, BREWERY_TYPE, ADDRESS_1, ADDRESS_2, ADDRESS_3, STATE_PROVINCE, POSTAL_CODE, LONGITUDE, LATITUDE, PHONE, WEBSITE_URL, STREET, COUNTRY, STATE, CITY, grp)
SELECT runs.ID, runs.NAME, runs.BREWERY_TYPE, runs.ADDRESS_1, runs.ADDRESS_2, runs.ADDRESS_3, runs.STATE_PROVINCE, runs.POSTAL_CODE, runs.LONGITUDE, runs.LATITUDE, runs.PHONE, runs.WEBSITE_URL, runs.STREET, runs.COUNTRY, runs.STATE, runs.CITY, a.INGEST_DATE AS VALID_FROM, b.NEXT_DAY AS VALID_TO, b.NEXT_DAY IS NULL AS IS_CURRENT
FROM runs JOIN days a ON a.DAY_INDEX = runs.f JOIN days b ON b.DAY_INDEX = runs.l
