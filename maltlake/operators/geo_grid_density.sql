-- Breweries per one-degree cell.
SELECT CAST(floor(LATITUDE) AS INTEGER) AS CELL_LAT, CAST(floor(LONGITUDE) AS INTEGER) AS CELL_LON,
       count(DISTINCT ID) AS BREWERIES, count(*) AS ROWS
FROM brewery_current WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL AND NOT (LATITUDE = 0.0 AND LONGITUDE = 0.0) AND LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180 GROUP BY 1, 2
