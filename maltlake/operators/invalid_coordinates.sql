-- Coordinate spellings that do not give valid positions.
SELECT COLUMN_NAME, RAW_VALUE, PROBLEM, count(*) AS ROWS FROM (
SELECT 'longitude' AS COLUMN_NAME, longitude AS RAW_VALUE,
  CASE WHEN NOT regexp_full_match(longitude, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 'not_a_number'
       WHEN abs(TRY_CAST(longitude AS DOUBLE)) > 180 THEN 'out_of_range' END AS PROBLEM
FROM brewery_feed WHERE longitude IS NOT NULL
UNION ALL
SELECT 'latitude' AS COLUMN_NAME, latitude AS RAW_VALUE,
  CASE WHEN NOT regexp_full_match(latitude, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 'not_a_number'
       WHEN abs(TRY_CAST(latitude AS DOUBLE)) > 90 THEN 'out_of_range' END AS PROBLEM
FROM brewery_feed WHERE latitude IS NOT NULL
) WHERE PROBLEM IS NOT NULL GROUP BY ALL
