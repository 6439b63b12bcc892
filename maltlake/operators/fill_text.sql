-- NULL text filled with UNKNOWN.
SELECT ingest_date, fetched_at, page, id, coalesce(name, 'UNKNOWN') AS name, coalesce(brewery_type, 'UNKNOWN') AS brewery_type, coalesce(address_1, 'UNKNOWN') AS address_1, coalesce(address_2, 'UNKNOWN') AS address_2, coalesce(address_3, 'UNKNOWN') AS address_3, coalesce(city, 'UNKNOWN') AS city, coalesce(state_province, 'UNKNOWN') AS state_province, coalesce(postal_code, 'UNKNOWN') AS postal_code, coalesce(country, 'UNKNOWN') AS country, longitude, latitude, coalesce(phone, 'UNKNOWN') AS phone, coalesce(website_url, 'UNKNOWN') AS website_url, coalesce(state, 'UNKNOWN') AS state, coalesce(street, 'UNKNOWN') AS street FROM brewery_feed
