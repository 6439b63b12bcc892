-- Rows per type and location.
SELECT BREWERY_TYPE, COUNTRY, STATE, CITY, count(*) AS NUMBER_OF_BREWERIES FROM brewery_current GROUP BY ALL
