-- API pages below a day's last page whose chosen body holds fewer than 50 records.
WITH chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ingest_date, page ORDER BY fetched_at DESC, response_id DESC) AS _rn
    FROM api_pages WHERE status = 200
  ) WHERE _rn = 1
),
usable AS (
  SELECT * FROM chosen WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
),
last AS (SELECT ingest_date, max(page) AS last_page FROM api_pages GROUP BY 1)
SELECT * FROM (
  SELECT u.ingest_date AS INGEST_DATE, u.page AS PAGE,
         CAST(CASE WHEN json_valid(u.body) THEN json_array_length(u.body) END AS BIGINT) AS RECORDS
  FROM usable u JOIN last l ON l.ingest_date = u.ingest_date
  WHERE u.page < l.last_page
) WHERE RECORDS < 50
