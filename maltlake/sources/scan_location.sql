-- Current silver rows of one city.
SELECT * FROM brewery_current WHERE COUNTRY = 'FREELAND' AND STATE = 'WESTMARK' AND CITY = 'PORT CALDER'
