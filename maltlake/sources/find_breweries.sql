SELECT * REPLACE (nullif(COUNTRY, '') AS COUNTRY, nullif(STATE, '') AS STATE, nullif(CITY, '') AS CITY)
FROM brewery_current WHERE ID IN (SELECT min(ID) FROM brewery_current UNION SELECT max(ID) FROM brewery_current)
