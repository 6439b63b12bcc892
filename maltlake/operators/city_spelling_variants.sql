-- Raw city spellings under cleaned locations with two or more.
WITH s AS (
  SELECT nullif(coalesce(upper(replace(trim(country, ' '), 'ß', 'SS')), 'UNKNOWN'), '') AS COUNTRY, nullif(coalesce(upper(replace(trim(state, ' '), 'ß', 'SS')), 'UNKNOWN'), '') AS STATE, nullif(coalesce(upper(replace(trim(city, ' '), 'ß', 'SS')), 'UNKNOWN'), '') AS CITY, city AS RAW_CITY, count(*) AS ROWS
  FROM brewery_feed WHERE id IS NOT NULL AND id <> '' GROUP BY ALL
)
SELECT * FROM s QUALIFY count(*) OVER (PARTITION BY COUNTRY, STATE, CITY) >= 2
