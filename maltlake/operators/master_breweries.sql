-- Rows of the same brewery merged into one record.
WITH keyed AS (
  SELECT *, CASE WHEN NAME <> 'UNKNOWN' THEN nullif(regexp_replace(NAME, '[^\p{L}\p{N}]', '', 'g'), '') END AS k,
    LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL AND NOT (LATITUDE = 0.0 AND LONGITUDE = 0.0)
      AND LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180 AS placed
  FROM brewery_current
),
rows AS (SELECT *, CASE WHEN k IS NULL THEN ID END AS i FROM keyed),
cells AS (
  UNPIVOT (SELECT COUNTRY, STATE, CITY, k, i, NAME, BREWERY_TYPE, ADDRESS_1, ADDRESS_2, ADDRESS_3, STATE_PROVINCE, POSTAL_CODE, PHONE, WEBSITE_URL, STREET FROM rows)
  ON NAME, BREWERY_TYPE, ADDRESS_1, ADDRESS_2, ADDRESS_3, STATE_PROVINCE, POSTAL_CODE, PHONE, WEBSITE_URL, STREET INTO NAME f VALUE v
),
ranked AS (
  SELECT COUNTRY, STATE, CITY, k, i, f, v,
    row_number() OVER (PARTITION BY COUNTRY, STATE, CITY, k, i, f ORDER BY count(*) DESC, v) AS place
  FROM cells WHERE v NOT IN ('', 'UNKNOWN') GROUP BY COUNTRY, STATE, CITY, k, i, f, v
),
best AS (SELECT COUNTRY, STATE, CITY, k, i, map_from_entries(list((f, v))) AS m FROM ranked WHERE place = 1 GROUP BY ALL),
merged AS (
  SELECT COUNTRY, STATE, CITY, k, i, min(ID) AS MASTER_ID, count(DISTINCT ID) AS IDS, count(*) AS n,
    min({'lat': LATITUDE, 'lon': LONGITUDE}) FILTER (placed) AS p
  FROM rows GROUP BY ALL
)
SELECT MASTER_ID, IDS, n AS ROWS, coalesce(m['NAME'], 'UNKNOWN') AS NAME, coalesce(m['BREWERY_TYPE'], 'UNKNOWN') AS BREWERY_TYPE,
  coalesce(m['ADDRESS_1'], 'UNKNOWN') AS ADDRESS_1, coalesce(m['ADDRESS_2'], 'UNKNOWN') AS ADDRESS_2,
  coalesce(m['ADDRESS_3'], 'UNKNOWN') AS ADDRESS_3, coalesce(m['STATE_PROVINCE'], 'UNKNOWN') AS STATE_PROVINCE,
  coalesce(m['POSTAL_CODE'], 'UNKNOWN') AS POSTAL_CODE, coalesce(p.lon, 0.0) AS LONGITUDE, coalesce(p.lat, 0.0) AS LATITUDE,
  coalesce(m['PHONE'], 'UNKNOWN') AS PHONE, coalesce(m['WEBSITE_URL'], 'UNKNOWN') AS WEBSITE_URL,
  coalesce(m['STREET'], 'UNKNOWN') AS STREET, g.COUNTRY, g.STATE, g.CITY
FROM merged g LEFT JOIN best b ON g.COUNTRY IS NOT DISTINCT FROM b.COUNTRY AND g.STATE IS NOT DISTINCT FROM b.STATE
  AND g.CITY IS NOT DISTINCT FROM b.CITY AND g.k IS NOT DISTINCT FROM b.k AND g.i IS NOT DISTINCT FROM b.i
