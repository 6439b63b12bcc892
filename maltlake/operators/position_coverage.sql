-- Share of each country's rows with a usable position.
SELECT COUNTRY, count(*) AS ROWS, count(*) FILTER (WHERE coalesce(LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL AND NOT (LATITUDE = 0.0 AND LONGITUDE = 0.0) AND LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180, false)) AS USABLE_ROWS,
       count(*) FILTER (WHERE coalesce(LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL AND NOT (LATITUDE = 0.0 AND LONGITUDE = 0.0) AND LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180, false)) / count(*) AS SHARE
FROM brewery_current GROUP BY COUNTRY
