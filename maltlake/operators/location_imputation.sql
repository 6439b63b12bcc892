-- Missing location parts taken from the nearest known city within 100 km.
WITH rows AS (
  SELECT *, row_number() OVER () AS r,
    coalesce(COUNTRY IN ('', 'UNKNOWN'), true) AS no_country, coalesce(STATE IN ('', 'UNKNOWN'), true) AS no_state,
    coalesce(CITY IN ('', 'UNKNOWN'), true) AS no_city,
    coalesce(NOT (LATITUDE = 0.0 AND LONGITUDE = 0.0) AND LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180, false) AS placed
  FROM brewery_current
),
known AS (
  SELECT COUNTRY AS c, STATE AS s, CITY AS t, radians(median(CAST(LATITUDE AS DOUBLE))) AS la, radians(median(CAST(LONGITUDE AS DOUBLE))) AS lo
  FROM rows WHERE placed AND NOT (no_country OR no_state OR no_city)
    AND NOT regexp_matches(concat_ws('|', '', COUNTRY, STATE, CITY, ''), '\|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]\|')
  GROUP BY ALL
),
near AS (
  SELECT r, c, s, t, 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((la - radians(CAST(LATITUDE AS DOUBLE))) / 2), 2)
    + cos(la) * cos(radians(CAST(LATITUDE AS DOUBLE))) * pow(sin((lo - radians(CAST(LONGITUDE AS DOUBLE))) / 2), 2)))) AS km
  FROM rows, known
  WHERE placed AND (no_country OR no_state OR no_city) AND (no_country OR COUNTRY = c) AND (no_state OR STATE = s) AND (no_city OR CITY = t)
),
nearest AS (SELECT * FROM near WHERE km <= 100 QUALIFY row_number() OVER (PARTITION BY r ORDER BY km, c, s, t) = 1)
SELECT ID, NAME, BREWERY_TYPE, ADDRESS_1, ADDRESS_2, ADDRESS_3, STATE_PROVINCE, POSTAL_CODE, LONGITUDE, LATITUDE, PHONE, WEBSITE_URL, STREET,
  CASE WHEN km IS NULL THEN COUNTRY ELSE c END AS COUNTRY, CASE WHEN km IS NULL THEN STATE ELSE s END AS STATE,
  CASE WHEN km IS NULL THEN CITY ELSE t END AS CITY, km IS NOT NULL AS FILLED
FROM rows LEFT JOIN nearest USING (r)
