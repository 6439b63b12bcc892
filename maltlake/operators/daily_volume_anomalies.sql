-- Valid rows per day against the preceding seven feed days.
WITH v AS (SELECT ingest_date AS INGEST_DATE, count(*) FILTER (WHERE id IS NOT NULL AND id <> '') AS VALID_ROWS FROM brewery_feed GROUP BY 1),
w AS (
  SELECT INGEST_DATE, VALID_ROWS,
         count(*) OVER p AS n, avg(VALID_ROWS) OVER p AS MEAN, stddev_pop(VALID_ROWS) OVER p AS STDDEV
  FROM v WINDOW p AS (ORDER BY INGEST_DATE ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT INGEST_DATE, VALID_ROWS, MEAN, STDDEV,
       CASE WHEN STDDEV <> 0 THEN (VALID_ROWS - MEAN) / STDDEV END AS Z,
       coalesce(abs(CASE WHEN STDDEV <> 0 THEN (VALID_ROWS - MEAN) / STDDEV END) > 3, false) AS ANOMALY
FROM w WHERE n >= 7
