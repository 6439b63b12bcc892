-- The current silver after a partitioned rewrite.
SELECT * FROM brewery_current
