-- Gold over current silver plus the latest API day stripped, no NULL keys, key order.
WITH chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ingest_date, page ORDER BY fetched_at DESC, response_id DESC) AS _rn
    FROM api_pages WHERE status = 200
  ) WHERE _rn = 1
),
usable AS (
  SELECT * FROM chosen WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
),
records AS (
  SELECT response_id, ingest_date, page, fetched_at,
  json_extract_string(e, '$.id') AS id,
  json_extract_string(e, '$.name') AS name,
  json_extract_string(e, '$.brewery_type') AS brewery_type,
  json_extract_string(e, '$.address_1') AS address_1,
  json_extract_string(e, '$.address_2') AS address_2,
  json_extract_string(e, '$.address_3') AS address_3,
  json_extract_string(e, '$.city') AS city,
  json_extract_string(e, '$.state_province') AS state_province,
  json_extract_string(e, '$.postal_code') AS postal_code,
  json_extract_string(e, '$.country') AS country,
  json_extract_string(e, '$.longitude') AS longitude,
  json_extract_string(e, '$.latitude') AS latitude,
  json_extract_string(e, '$.phone') AS phone,
  json_extract_string(e, '$.website_url') AS website_url,
  json_extract_string(e, '$.state') AS state,
  json_extract_string(e, '$.street') AS street
  FROM (SELECT response_id, ingest_date, page, fetched_at, unnest(CAST(json(body) AS JSON[])) AS e FROM usable)
),
silver AS (
  SELECT BREWERY_TYPE, COUNTRY, STATE, CITY FROM brewery_current
  UNION ALL
  SELECT coalesce(upper(replace(regexp_replace(brewery_type, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), 'ß', 'SS')), 'UNKNOWN'), nullif(coalesce(upper(replace(regexp_replace(country, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), 'ß', 'SS')), 'UNKNOWN'), ''), nullif(coalesce(upper(replace(regexp_replace(state, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), 'ß', 'SS')), 'UNKNOWN'), ''), nullif(coalesce(upper(replace(regexp_replace(city, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), 'ß', 'SS')), 'UNKNOWN'), '')
  FROM records WHERE id IS NOT NULL AND id <> '' AND ingest_date = (SELECT max(ingest_date) FROM api_pages)
)
SELECT BREWERY_TYPE, COUNTRY, STATE, CITY, count(*) AS NUMBER_OF_BREWERIES
FROM silver
WHERE BREWERY_TYPE IS NOT NULL AND COUNTRY IS NOT NULL AND STATE IS NOT NULL AND CITY IS NOT NULL
GROUP BY ALL ORDER BY 1, 2, 3, 4
