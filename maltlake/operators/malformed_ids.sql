-- Ids outside the API's format per day.
SELECT ingest_date AS INGEST_DATE, PROBLEM, count(*) AS ROWS FROM (
  SELECT ingest_date, CASE WHEN id IS NULL THEN 'null' WHEN id = '' THEN 'empty'
    WHEN regexp_full_match(id, '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+') THEN 'blank'
    WHEN NOT regexp_full_match(id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN 'malformed' END AS PROBLEM
  FROM brewery_feed
) WHERE PROBLEM IS NOT NULL GROUP BY ALL
