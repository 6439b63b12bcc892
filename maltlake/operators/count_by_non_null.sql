-- Rows per type and location without NULL keys.
SELECT BREWERY_TYPE, COUNTRY, STATE, CITY, count(*) AS NUMBER_OF_BREWERIES FROM brewery_current
WHERE BREWERY_TYPE IS NOT NULL AND COUNTRY IS NOT NULL AND STATE IS NOT NULL AND CITY IS NOT NULL GROUP BY ALL
