-- Raw postal codes split into code and extension.
SELECT postal_code AS RAW_POSTAL_CODE,
  CASE WHEN regexp_full_match(trim(postal_code, ' '), '[0-9]{5}(-[0-9]{4})?') THEN substr(trim(postal_code, ' '), 1, 5) END AS ZIP5,
  CASE WHEN regexp_full_match(trim(postal_code, ' '), '[0-9]{5}-[0-9]{4}') THEN substr(trim(postal_code, ' '), 7, 4) END AS PLUS4,
  count(*) AS ROWS
FROM brewery_feed WHERE postal_code IS NOT NULL GROUP BY postal_code
