-- Rows fetched after their snapshot day, per day.
SELECT ingest_date AS INGEST_DATE, count(*) AS LATE_ROWS, count(DISTINCT page) AS LATE_PAGES,
       date_diff('second', CAST(ingest_date AS TIMESTAMP), max(fetched_at)) AS MAX_DELAY_SECONDS
FROM brewery_feed WHERE CAST(fetched_at AS DATE) > ingest_date GROUP BY 1
