-- Median position per city.
WITH cent AS (
  SELECT COUNTRY, STATE, CITY, median(CAST(LATITUDE AS DOUBLE)) AS MEDIAN_LATITUDE, median(CAST(LONGITUDE AS DOUBLE)) AS MEDIAN_LONGITUDE,
         count(*) AS POSITIONS
  FROM brewery_current WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL AND NOT (LATITUDE = 0.0 AND LONGITUDE = 0.0) AND LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180 GROUP BY ALL
)
SELECT * FROM cent
