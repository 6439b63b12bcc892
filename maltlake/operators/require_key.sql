-- Rows with an id that is neither NULL nor empty.
SELECT * FROM brewery_feed WHERE id IS NOT NULL AND id <> ''
