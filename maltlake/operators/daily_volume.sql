-- Volume and freshness per feed day.
SELECT ingest_date AS INGEST_DATE, count(*) AS ROWS, count(*) FILTER (WHERE id IS NOT NULL AND id <> '') AS VALID_ROWS,
       count(DISTINCT CASE WHEN id IS NOT NULL AND id <> '' THEN id END) AS DISTINCT_IDS, count(DISTINCT page) AS PAGES,
       min(fetched_at) AS FIRST_FETCHED_AT, max(fetched_at) AS LAST_FETCHED_AT
FROM brewery_feed GROUP BY 1
