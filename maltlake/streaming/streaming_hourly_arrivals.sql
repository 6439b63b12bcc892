-- Rows, valid rows and pages per hour of fetch time.
SELECT date_trunc('hour', fetched_at) AS WINDOW_START, count(*) AS ROWS, count(*) FILTER (WHERE id IS NOT NULL AND id <> '') AS VALID_ROWS,
       count(DISTINCT (ingest_date, page)) AS PAGES
FROM brewery_feed GROUP BY 1
