-- Per API day: usable pages, whether 95 % of the pages are usable, and the day served after it with its breweries.
WITH chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ingest_date, page ORDER BY fetched_at DESC, response_id DESC) AS _rn
    FROM api_pages WHERE status = 200
  ) WHERE _rn = 1
),
usable AS (
  SELECT * FROM chosen WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
),
records AS (
  SELECT ingest_date, json_extract_string(e, '$.id') AS id
  FROM (SELECT ingest_date, unnest(CAST(json(body) AS JSON[])) AS e FROM usable)
),
days AS (
  SELECT p.ingest_date AS day, p.pages, coalesce(u.usable, 0) AS usable, coalesce(r.breweries, 0) AS breweries,
         coalesce(u.usable, 0) / p.pages >= 0.95::DOUBLE AS published
  FROM (SELECT ingest_date, count(DISTINCT page) AS pages FROM api_pages GROUP BY ALL) p
  LEFT JOIN (SELECT ingest_date, count(*) AS usable FROM usable GROUP BY ALL) u USING (ingest_date)
  LEFT JOIN (SELECT ingest_date, count(*) AS breweries FROM records WHERE id <> '' GROUP BY ALL) r USING (ingest_date)
),
served AS (
  SELECT *, max(CASE WHEN published THEN day END) OVER (ORDER BY day) AS served_date FROM days
)
SELECT s.day AS INGEST_DATE, s.pages AS PAGES, s.usable AS USABLE_PAGES, s.published AS PUBLISHED,
       s.served_date AS SERVED_DATE, d.breweries AS BREWERIES
FROM served s LEFT JOIN days d ON d.day = s.served_date
