-- Records per day, field and JSON type in the chosen usable page bodies.
WITH chosen AS (
  SELECT * FROM api_pages WHERE status = 200
  QUALIFY row_number() OVER (PARTITION BY ingest_date, page ORDER BY fetched_at DESC, response_id DESC) = 1
),
usable AS (SELECT ingest_date, body FROM chosen WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END),
elements AS (SELECT ingest_date, unnest(CAST(json(body) AS JSON[])) AS e FROM usable),
records AS (SELECT *, row_number() OVER () AS r FROM elements WHERE json_type(e) = 'OBJECT'),
fields AS (
  SELECT ingest_date, r, j.key AS f, CASE j.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
    WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'number' END AS t
  FROM records, json_each(e) j
),
absent AS (
  SELECT ingest_date, f, 'missing' AS t
  FROM records, (SELECT unnest(['id', 'name', 'brewery_type', 'address_1', 'address_2', 'address_3', 'city', 'state_province', 'postal_code',
    'country', 'longitude', 'latitude', 'phone', 'website_url', 'state', 'street']) AS f)
  WHERE NOT list_contains(json_keys(e), f)
)
SELECT ingest_date AS INGEST_DATE, f AS FIELD, t AS JSON_TYPE, count(*) AS RECORDS
FROM (SELECT ingest_date, f, t FROM fields UNION ALL SELECT * FROM absent) GROUP BY ALL
