-- The current silver scanned back from its partition folders.
SELECT * FROM brewery_current
