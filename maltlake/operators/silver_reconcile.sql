-- Current silver against the latest feed day, per location.
WITH n AS (
  SELECT nullif(coalesce(upper(replace(trim(country, ' '), 'ß', 'SS')), 'UNKNOWN'), '') AS COUNTRY, nullif(coalesce(upper(replace(trim(state, ' '), 'ß', 'SS')), 'UNKNOWN'), '') AS STATE, nullif(coalesce(upper(replace(trim(city, ' '), 'ß', 'SS')), 'UNKNOWN'), '') AS CITY, id AS ID
  FROM brewery_feed WHERE id IS NOT NULL AND id <> '' AND ingest_date = (SELECT max(ingest_date) FROM brewery_feed)
),
u AS (SELECT COUNTRY, STATE, CITY, ID, 1 AS c, 0 AS n FROM brewery_current UNION ALL SELECT COUNTRY, STATE, CITY, ID, 0, 1 FROM n),
p AS (SELECT COUNTRY, STATE, CITY, ID, sum(c) AS c, sum(n) AS n FROM u GROUP BY ALL)
SELECT COUNTRY, STATE, CITY, sum(c) AS ROWS_CURRENT, sum(n) AS ROWS_NEW,
       count(*) FILTER (WHERE c > 0 AND n = 0) AS IDS_ONLY_CURRENT, count(*) FILTER (WHERE n > 0 AND c = 0) AS IDS_ONLY_NEW
FROM p GROUP BY ALL
