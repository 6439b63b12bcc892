-- Rows per type and location in key order.
SELECT BREWERY_TYPE, COUNTRY, STATE, CITY, count(*) AS NUMBER_OF_BREWERIES FROM brewery_current GROUP BY ALL ORDER BY 1, 2, 3, 4
