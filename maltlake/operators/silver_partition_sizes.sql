-- Size, share and rank of each location partition.
WITH p AS (SELECT COUNTRY, STATE, CITY, count(*) AS ROWS FROM brewery_current GROUP BY ALL)
SELECT COUNTRY, STATE, CITY, ROWS, ROWS / (SELECT count(*) FROM brewery_current) AS SHARE,
       CAST(rank() OVER (ORDER BY ROWS DESC) AS INTEGER) AS RANK
FROM p
