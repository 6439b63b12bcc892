-- Gold written as a plain table.
SELECT BREWERY_TYPE, COUNTRY, STATE, CITY, count(*) AS NUMBER_OF_BREWERIES FROM brewery_current GROUP BY ALL
