-- States found under several countries.
WITH p AS (SELECT STATE, COUNTRY, count(*) AS ROWS FROM brewery_current WHERE STATE IS NOT NULL GROUP BY ALL)
SELECT * FROM p QUALIFY count(*) OVER (PARTITION BY STATE) >= 2
