-- Breweries per website host.
SELECT HOST, count(DISTINCT ID) AS BREWERIES, count(*) AS ROWS FROM (
  SELECT ID, nullif(regexp_replace(lower(regexp_extract(WEBSITE_URL, '^(?i)https?://([^/?#:]*)', 1)), '^www\.', ''), '') AS HOST
  FROM brewery_current WHERE regexp_matches(WEBSITE_URL, '^(?i)https?://') AND WEBSITE_URL <> 'UNKNOWN'
) WHERE HOST IS NOT NULL GROUP BY 1
