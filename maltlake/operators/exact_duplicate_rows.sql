-- Exact repeated rows per day.
WITH c AS (SELECT ingest_date, count(*) AS n FROM brewery_feed GROUP BY ingest_date, fetched_at, page, id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country, longitude, latitude, phone, website_url, state, street)
SELECT ingest_date AS INGEST_DATE, sum(n) AS ROWS, count(*) AS DISTINCT_ROWS, sum(n) - count(*) AS EXTRA_COPIES,
       count(*) FILTER (WHERE n > 1) AS REPEATED_ROWS
FROM c GROUP BY 1
