-- Counts per type by country, state and city.
SELECT 'country' AS LEVEL, BREWERY_TYPE, COUNTRY, CAST(NULL AS VARCHAR) AS STATE, CAST(NULL AS VARCHAR) AS CITY, count(*) AS NUMBER_OF_BREWERIES
FROM brewery_current GROUP BY BREWERY_TYPE, COUNTRY
UNION ALL
SELECT 'state', BREWERY_TYPE, COUNTRY, STATE, NULL, count(*) FROM brewery_current GROUP BY BREWERY_TYPE, COUNTRY, STATE
UNION ALL
SELECT 'city', BREWERY_TYPE, COUNTRY, STATE, CITY, count(*) FROM brewery_current GROUP BY BREWERY_TYPE, COUNTRY, STATE, CITY
