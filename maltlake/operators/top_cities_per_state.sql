-- Five largest cities per state, ties kept.
WITH c AS (SELECT COUNTRY, STATE, CITY, count(*) AS BREWERIES FROM brewery_current WHERE CITY IS NOT NULL GROUP BY ALL)
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY COUNTRY, STATE ORDER BY BREWERIES DESC) AS INTEGER) AS RANK FROM c) WHERE RANK <= 5
