-- Pages absent below each day's last page.
WITH m AS (SELECT ingest_date, max(page) AS mx FROM brewery_feed GROUP BY 1),
s AS (SELECT ingest_date, unnest(generate_series(1, mx)) AS p FROM m)
SELECT ingest_date AS INGEST_DATE, CAST(p AS INTEGER) AS PAGE FROM s
WHERE NOT EXISTS (SELECT 1 FROM brewery_feed f WHERE f.ingest_date = s.ingest_date AND f.page = s.p)
