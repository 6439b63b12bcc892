-- First day, first fetch and rows per valid id.
SELECT id AS ID, min(ingest_date) AS FIRST_INGEST_DATE, min(fetched_at) AS FIRST_FETCHED_AT, count(*) AS ROWS
FROM brewery_feed WHERE id IS NOT NULL AND id <> '' GROUP BY id
