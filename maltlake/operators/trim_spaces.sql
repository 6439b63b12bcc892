-- Text trimmed of spaces only.
SELECT ingest_date, fetched_at, page, id, trim(name, ' ') AS name, trim(brewery_type, ' ') AS brewery_type, trim(address_1, ' ') AS address_1, trim(address_2, ' ') AS address_2, trim(address_3, ' ') AS address_3, trim(city, ' ') AS city, trim(state_province, ' ') AS state_province, trim(postal_code, ' ') AS postal_code, trim(country, ' ') AS country, longitude, latitude, trim(phone, ' ') AS phone, trim(website_url, ' ') AS website_url, trim(state, ' ') AS state, trim(street, ' ') AS street FROM brewery_feed
