-- Added, removed, changed and unchanged breweries per feed day.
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
recs AS (SELECT DISTINCT INGEST_DATE, ID, NAME, BREWERY_TYPE, ADDRESS_1, ADDRESS_2, ADDRESS_3, STATE_PROVINCE, POSTAL_CODE, LONGITUDE, LATITUDE, PHONE, WEBSITE_URL, STREET, COUNTRY, STATE, CITY FROM silver),
days AS (
  SELECT INGEST_DATE, row_number() OVER (ORDER BY INGEST_DATE) AS DAY_INDEX,
         lead(INGEST_DATE) OVER (ORDER BY INGEST_DATE) AS NEXT_DAY, lag(INGEST_DATE) OVER (ORDER BY INGEST_DATE) AS PREVIOUS_DAY
  FROM (SELECT DISTINCT ingest_date AS INGEST_DATE FROM brewery_feed)
),
t AS (
  SELECT r.INGEST_DATE AS d, ID, NAME, BREWERY_TYPE, ADDRESS_1, ADDRESS_2, ADDRESS_3, STATE_PROVINCE, POSTAL_CODE, LONGITUDE, LATITUDE, PHONE, WEBSITE_URL, STREET, COUNTRY, STATE, CITY, 1 AS now_, 0 AS before_ FROM recs r
  UNION ALL
  SELECT days.NEXT_DAY, ID, NAME, BREWERY_TYPE, ADDRESS_1, ADDRESS_2, ADDRESS_3, STATE_PROVINCE, POSTAL_CODE, LONGITUDE, LATITUDE, PHONE, WEBSITE_URL, STREET, COUNTRY, STATE, CITY, 0, 1 FROM recs r JOIN days USING (INGEST_DATE) WHERE days.NEXT_DAY IS NOT NULL
),
pr AS (SELECT d, ID, max(now_) AS n, max(before_) AS b FROM t GROUP BY d, ID, NAME, BREWERY_TYPE, ADDRESS_1, ADDRESS_2, ADDRESS_3, STATE_PROVINCE, POSTAL_CODE, LONGITUDE, LATITUDE, PHONE, WEBSITE_URL, STREET, COUNTRY, STATE, CITY),
pi AS (SELECT d, ID, sum(n) AS nn, sum(b) AS nb, count(*) FILTER (WHERE n = 1 AND b = 1) AS nboth FROM pr GROUP BY d, ID)
SELECT days.INGEST_DATE,
  count(*) FILTER (WHERE nb = 0 AND nn > 0) AS ADDED,
  count(*) FILTER (WHERE nn = 0 AND nb > 0) AS REMOVED,
  count(*) FILTER (WHERE nn > 0 AND nb > 0 AND NOT (nboth = nn AND nboth = nb)) AS CHANGED,
  count(*) FILTER (WHERE nn > 0 AND nb > 0 AND nboth = nn AND nboth = nb) AS UNCHANGED
FROM days LEFT JOIN pi ON pi.d = days.INGEST_DATE
WHERE days.PREVIOUS_DAY IS NOT NULL GROUP BY 1
