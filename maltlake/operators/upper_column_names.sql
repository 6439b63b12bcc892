-- The feed with upper-case column names.
SELECT ingest_date AS INGEST_DATE, fetched_at AS FETCHED_AT, page AS PAGE, id AS ID, name AS NAME, brewery_type AS BREWERY_TYPE, address_1 AS ADDRESS_1, address_2 AS ADDRESS_2, address_3 AS ADDRESS_3, city AS CITY, state_province AS STATE_PROVINCE, postal_code AS POSTAL_CODE, country AS COUNTRY, longitude AS LONGITUDE, latitude AS LATITUDE, phone AS PHONE, website_url AS WEBSITE_URL, state AS STATE, street AS STREET FROM brewery_feed
