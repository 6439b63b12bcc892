-- Unusable positions replaced by the city median.
WITH cent AS (
  SELECT COUNTRY, STATE, CITY, median(CAST(LATITUDE AS DOUBLE)) AS MEDIAN_LATITUDE, median(CAST(LONGITUDE AS DOUBLE)) AS MEDIAN_LONGITUDE,
         count(*) AS POSITIONS
  FROM brewery_current WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL AND NOT (LATITUDE = 0.0 AND LONGITUDE = 0.0) AND LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180 GROUP BY ALL
)
SELECT c.ID, c.NAME, c.BREWERY_TYPE, c.ADDRESS_1, c.ADDRESS_2, c.ADDRESS_3, c.STATE_PROVINCE, c.POSTAL_CODE,
  CASE WHEN imp THEN CAST(m.MEDIAN_LONGITUDE AS FLOAT) ELSE c.LONGITUDE END AS LONGITUDE,
  CASE WHEN imp THEN CAST(m.MEDIAN_LATITUDE AS FLOAT) ELSE c.LATITUDE END AS LATITUDE,
  c.PHONE, c.WEBSITE_URL, c.STREET, c.COUNTRY, c.STATE, c.CITY, imp AS IMPUTED
FROM (SELECT *, NOT coalesce(LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL AND NOT (LATITUDE = 0.0 AND LONGITUDE = 0.0) AND LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180, false) AS unusable FROM brewery_current) c
LEFT JOIN cent m ON m.COUNTRY IS NOT DISTINCT FROM c.COUNTRY AND m.STATE IS NOT DISTINCT FROM c.STATE AND m.CITY IS NOT DISTINCT FROM c.CITY,
LATERAL (SELECT c.unusable AND m.MEDIAN_LATITUDE IS NOT NULL AS imp)
