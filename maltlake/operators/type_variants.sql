-- Raw type spellings and their cleaned value.
SELECT brewery_type AS RAW_TYPE, coalesce(upper(replace(trim(brewery_type, ' '), 'ß', 'SS')), 'UNKNOWN') AS CLEANED, count(*) AS ROWS FROM brewery_feed GROUP BY brewery_type
