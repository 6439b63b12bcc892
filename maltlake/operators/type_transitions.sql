-- Type changes between consecutive listed days.
WITH d AS (
  SELECT id, ingest_date, coalesce(upper(replace(trim(brewery_type, ' '), 'ß', 'SS')), 'UNKNOWN') AS t, fetched_at FROM brewery_feed WHERE id IS NOT NULL AND id <> ''
),
last AS (
  SELECT id, ingest_date, t FROM d
  QUALIFY row_number() OVER (PARTITION BY id, ingest_date ORDER BY fetched_at DESC, t DESC) = 1
),
p AS (SELECT id, lag(t) OVER (PARTITION BY id ORDER BY ingest_date) AS FROM_TYPE, t AS TO_TYPE FROM last)
SELECT FROM_TYPE, TO_TYPE, count(*) AS TRANSITIONS, count(DISTINCT id) AS BREWERIES
FROM p WHERE FROM_TYPE IS NOT NULL AND FROM_TYPE <> TO_TYPE GROUP BY 1, 2
