-- Text stripped of all Unicode whitespace.
SELECT ingest_date, fetched_at, page, id, regexp_replace(name, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS name, regexp_replace(brewery_type, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS brewery_type, regexp_replace(address_1, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS address_1, regexp_replace(address_2, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS address_2, regexp_replace(address_3, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS address_3, regexp_replace(city, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS city, regexp_replace(state_province, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS state_province, regexp_replace(postal_code, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS postal_code, regexp_replace(country, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS country, longitude, latitude, regexp_replace(phone, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS phone, regexp_replace(website_url, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS website_url, regexp_replace(state, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS state, regexp_replace(street, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS street FROM brewery_feed
