-- Current ids missing from the latest feed day.
WITH l AS (SELECT DISTINCT id FROM brewery_feed WHERE ingest_date = (SELECT max(ingest_date) FROM brewery_feed) AND id IS NOT NULL),
ls AS (SELECT id, max(ingest_date) AS LAST_SEEN FROM brewery_feed GROUP BY id)
SELECT c.ID, ls.LAST_SEEN, count(*) AS ROWS_IN_CURRENT
FROM brewery_current c LEFT JOIN ls ON ls.id = c.ID
WHERE c.ID NOT IN (SELECT id FROM l)
GROUP BY c.ID, ls.LAST_SEEN
