-- Share of each type per country.
WITH t AS (SELECT COUNTRY, BREWERY_TYPE, count(*) AS BREWERIES FROM brewery_current GROUP BY ALL)
SELECT COUNTRY, BREWERY_TYPE, BREWERIES, CAST(sum(BREWERIES) OVER (PARTITION BY COUNTRY) AS BIGINT) AS COUNTRY_TOTAL,
       BREWERIES / sum(BREWERIES) OVER (PARTITION BY COUNTRY) AS SHARE
FROM t
