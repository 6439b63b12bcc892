-- Gold counts against the previous feed day.
WITH silver AS (
  SELECT ingest_date AS INGEST_DATE, fetched_at,
  id AS ID,
  coalesce(upper(replace(trim(name, ' '), 'ß', 'SS')), 'UNKNOWN') AS NAME,
  coalesce(upper(replace(trim(brewery_type, ' '), 'ß', 'SS')), 'UNKNOWN') AS BREWERY_TYPE,
  coalesce(upper(replace(trim(address_1, ' '), 'ß', 'SS')), 'UNKNOWN') AS ADDRESS_1,
  coalesce(upper(replace(trim(address_2, ' '), 'ß', 'SS')), 'UNKNOWN') AS ADDRESS_2,
  coalesce(upper(replace(trim(address_3, ' '), 'ß', 'SS')), 'UNKNOWN') AS ADDRESS_3,
  coalesce(upper(replace(trim(state_province, ' '), 'ß', 'SS')), 'UNKNOWN') AS STATE_PROVINCE,
  coalesce(upper(replace(trim(postal_code, ' '), 'ß', 'SS')), 'UNKNOWN') AS POSTAL_CODE,
  CASE WHEN longitude IS NULL THEN CAST(0.0 AS FLOAT) WHEN regexp_full_match(longitude, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(longitude AS FLOAT) END AS LONGITUDE,
  CASE WHEN latitude IS NULL THEN CAST(0.0 AS FLOAT) WHEN regexp_full_match(latitude, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(latitude AS FLOAT) END AS LATITUDE,
  coalesce(upper(replace(trim(phone, ' '), 'ß', 'SS')), 'UNKNOWN') AS PHONE,
  coalesce(upper(replace(trim(website_url, ' '), 'ß', 'SS')), 'UNKNOWN') AS WEBSITE_URL,
  coalesce(upper(replace(trim(street, ' '), 'ß', 'SS')), 'UNKNOWN') AS STREET,
  nullif(coalesce(upper(replace(trim(country, ' '), 'ß', 'SS')), 'UNKNOWN'), '') AS COUNTRY,
  nullif(coalesce(upper(replace(trim(state, ' '), 'ß', 'SS')), 'UNKNOWN'), '') AS STATE,
  nullif(coalesce(upper(replace(trim(city, ' '), 'ß', 'SS')), 'UNKNOWN'), '') AS CITY
  FROM brewery_feed WHERE id IS NOT NULL AND id <> ''
),
days AS (
  SELECT INGEST_DATE, row_number() OVER (ORDER BY INGEST_DATE) AS DAY_INDEX,
         lead(INGEST_DATE) OVER (ORDER BY INGEST_DATE) AS NEXT_DAY, lag(INGEST_DATE) OVER (ORDER BY INGEST_DATE) AS PREVIOUS_DAY
  FROM (SELECT DISTINCT ingest_date AS INGEST_DATE FROM brewery_feed)
),
g AS (SELECT INGEST_DATE, BREWERY_TYPE, COUNTRY, STATE, CITY, count(*) AS n FROM silver GROUP BY ALL),
u AS (
  SELECT INGEST_DATE, BREWERY_TYPE, COUNTRY, STATE, CITY, n AS now_, 0 AS before_ FROM g
  UNION ALL
  SELECT days.NEXT_DAY, BREWERY_TYPE, COUNTRY, STATE, CITY, 0, n FROM g JOIN days USING (INGEST_DATE) WHERE days.NEXT_DAY IS NOT NULL
)
SELECT INGEST_DATE, BREWERY_TYPE, COUNTRY, STATE, CITY, sum(now_) AS COUNT_NOW, sum(before_) AS COUNT_BEFORE,
       sum(now_) - sum(before_) AS DELTA
FROM u WHERE INGEST_DATE > (SELECT min(INGEST_DATE) FROM days) GROUP BY ALL
