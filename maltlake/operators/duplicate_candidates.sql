-- Ids sharing a normalised name at one location.
WITH k AS (
  SELECT DISTINCT regexp_replace(NAME, '[^\p{L}\p{N}]', '', 'g') AS NAME_KEY, COUNTRY, STATE, CITY, ID
  FROM brewery_current WHERE NAME <> 'UNKNOWN'
)
SELECT NAME_KEY, COUNTRY, STATE, CITY, list_sort(list(ID)) AS IDS, CAST(count(*) AS INTEGER) AS N
FROM k WHERE NAME_KEY <> '' GROUP BY ALL HAVING count(*) >= 2
