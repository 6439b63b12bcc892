-- Every pair of breweries with usable positions, ranked by distance.
WITH places AS (
  SELECT DISTINCT ID, radians(LATITUDE::DOUBLE) AS lat, radians(LONGITUDE::DOUBLE) AS lon FROM brewery_current
  WHERE LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180 AND NOT (LATITUDE = 0 AND LONGITUDE = 0)
),
pairs AS (
  SELECT a.ID, b.ID AS NEAR_ID,
         min(2 * 6371 * asin(least(1.0, sqrt(pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))))) AS DISTANCE_KM
  FROM places a JOIN places b ON a.ID <> b.ID GROUP BY ALL
)
SELECT ID, row_number() OVER nearest AS NEAR_RANK, NEAR_ID, DISTANCE_KM FROM pairs
WINDOW nearest AS (PARTITION BY ID ORDER BY DISTANCE_KM, NEAR_ID) QUALIFY NEAR_RANK <= 5
