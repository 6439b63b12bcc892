-- Id pairs within 100 metres, by brute force.
WITH u AS (SELECT DISTINCT ID, LATITUDE, LONGITUDE FROM brewery_current WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL AND NOT (LATITUDE = 0.0 AND LONGITUDE = 0.0) AND LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180)
SELECT a.ID AS ID_A, b.ID AS ID_B, min(2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(CAST(b.LATITUDE AS DOUBLE)) - radians(CAST(a.LATITUDE AS DOUBLE))) / 2), 2) + cos(radians(CAST(a.LATITUDE AS DOUBLE))) * cos(radians(CAST(b.LATITUDE AS DOUBLE))) * pow(sin((radians(CAST(b.LONGITUDE AS DOUBLE)) - radians(CAST(a.LONGITUDE AS DOUBLE))) / 2), 2))))) AS DISTANCE_KM
FROM u a JOIN u b ON a.ID < b.ID
WHERE 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(CAST(b.LATITUDE AS DOUBLE)) - radians(CAST(a.LATITUDE AS DOUBLE))) / 2), 2) + cos(radians(CAST(a.LATITUDE AS DOUBLE))) * cos(radians(CAST(b.LATITUDE AS DOUBLE))) * pow(sin((radians(CAST(b.LONGITUDE AS DOUBLE)) - radians(CAST(a.LONGITUDE AS DOUBLE))) / 2), 2)))) <= 0.1
GROUP BY 1, 2
