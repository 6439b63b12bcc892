-- Pages without a usable response up to 15 minutes after their first unusable one.
WITH responses AS (
  SELECT ingest_date, page, response_id, status, fetched_at,
         CASE WHEN status = 200 AND json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS usable
  FROM api_pages
),
failed AS (
  SELECT ingest_date, page, min(fetched_at) AS failed_at FROM responses WHERE NOT usable GROUP BY ALL
)
SELECT f.ingest_date AS INGEST_DATE, f.page AS PAGE, f.failed_at AS FAILED_AT, count(*) AS ATTEMPTS,
       arg_max(r.status, (r.fetched_at, r.response_id)) AS LAST_STATUS
FROM failed f JOIN responses r
  ON r.ingest_date = f.ingest_date AND r.page = f.page AND r.fetched_at <= f.failed_at + INTERVAL 15 MINUTE
GROUP BY ALL
HAVING NOT bool_or(r.usable)
