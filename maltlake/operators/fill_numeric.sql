-- NULL coordinates filled with the text 0.0.
SELECT ingest_date, fetched_at, page, id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country, coalesce(longitude, '0.0') AS longitude, coalesce(latitude, '0.0') AS latitude, phone, website_url, state, street FROM brewery_feed
