-- Gold counts of the current silver.
SELECT BREWERY_TYPE, COUNTRY, STATE, CITY, count(*) AS NUMBER_OF_BREWERIES FROM brewery_current GROUP BY ALL
