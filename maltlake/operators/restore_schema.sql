-- The current silver with its declared types.
SELECT * FROM brewery_current
