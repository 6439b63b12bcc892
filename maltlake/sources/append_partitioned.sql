-- The current silver appended twice.
SELECT * FROM brewery_current UNION ALL SELECT * FROM brewery_current
