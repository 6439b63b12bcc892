-- Usable rows over 100 km from their city median.
WITH cent AS (
  SELECT COUNTRY, STATE, CITY, median(CAST(LATITUDE AS DOUBLE)) AS MEDIAN_LATITUDE, median(CAST(LONGITUDE AS DOUBLE)) AS MEDIAN_LONGITUDE,
         count(*) AS POSITIONS
  FROM brewery_current WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL AND NOT (LATITUDE = 0.0 AND LONGITUDE = 0.0) AND LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180 GROUP BY ALL
),
u AS (SELECT * FROM brewery_current WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL AND NOT (LATITUDE = 0.0 AND LONGITUDE = 0.0) AND LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180)
SELECT * FROM (
  SELECT c.ID, c.COUNTRY, c.STATE, c.CITY, c.LATITUDE, c.LONGITUDE,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(CAST(m.MEDIAN_LATITUDE AS DOUBLE)) - radians(CAST(c.LATITUDE AS DOUBLE))) / 2), 2) + cos(radians(CAST(c.LATITUDE AS DOUBLE))) * cos(radians(CAST(m.MEDIAN_LATITUDE AS DOUBLE))) * pow(sin((radians(CAST(m.MEDIAN_LONGITUDE AS DOUBLE)) - radians(CAST(c.LONGITUDE AS DOUBLE))) / 2), 2)))) AS DISTANCE_KM
  FROM u c
  JOIN cent m ON m.COUNTRY IS NOT DISTINCT FROM c.COUNTRY AND m.STATE IS NOT DISTINCT FROM c.STATE AND m.CITY IS NOT DISTINCT FROM c.CITY
) WHERE DISTANCE_KM > 100
