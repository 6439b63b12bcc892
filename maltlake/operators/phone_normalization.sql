-- Raw phones as digits.
SELECT phone AS RAW_PHONE, regexp_replace(phone, '[^0-9]', '', 'g') AS DIGITS,
       length(regexp_replace(phone, '[^0-9]', '', 'g')) = 10 AS VALID, count(*) AS ROWS
FROM brewery_feed WHERE phone IS NOT NULL GROUP BY phone
