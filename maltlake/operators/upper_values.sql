-- Text upper-cased.
SELECT ingest_date, fetched_at, page, id, upper(replace(name, 'ß', 'SS')) AS name, upper(replace(brewery_type, 'ß', 'SS')) AS brewery_type, upper(replace(address_1, 'ß', 'SS')) AS address_1, upper(replace(address_2, 'ß', 'SS')) AS address_2, upper(replace(address_3, 'ß', 'SS')) AS address_3, upper(replace(city, 'ß', 'SS')) AS city, upper(replace(state_province, 'ß', 'SS')) AS state_province, upper(replace(postal_code, 'ß', 'SS')) AS postal_code, upper(replace(country, 'ß', 'SS')) AS country, longitude, latitude, upper(replace(phone, 'ß', 'SS')) AS phone, upper(replace(website_url, 'ß', 'SS')) AS website_url, upper(replace(state, 'ß', 'SS')) AS state, upper(replace(street, 'ß', 'SS')) AS street FROM brewery_feed
