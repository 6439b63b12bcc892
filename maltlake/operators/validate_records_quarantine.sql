-- Rule failures per day.
WITH r AS (
  SELECT ingest_date,
    NOT (id IS NOT NULL AND id <> '') AS missing_id,
    coalesce((longitude IS NOT NULL AND (NOT regexp_full_match(longitude, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') OR abs(TRY_CAST(longitude AS DOUBLE)) > 180))
          OR (latitude IS NOT NULL AND (NOT regexp_full_match(latitude, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') OR abs(TRY_CAST(latitude AS DOUBLE)) > 90)), false) AS bad_coordinate,
    coalesce(upper(replace(trim(brewery_type, ' '), 'ß', 'SS')), 'UNKNOWN') NOT IN ('MICRO', 'NANO', 'REGIONAL', 'BREWPUB', 'LARGE', 'PLANNING', 'BAR', 'CONTRACT', 'PROPRIETOR', 'CLOSED') AS unknown_type
  FROM brewery_feed
)
SELECT ingest_date AS INGEST_DATE, 'MISSING_ID' AS RULE, count(*) AS FAILED_ROWS FROM r WHERE missing_id GROUP BY 1
UNION ALL
SELECT ingest_date, 'BAD_COORDINATE', count(*) FROM r WHERE bad_coordinate GROUP BY 1
UNION ALL
SELECT ingest_date, 'UNKNOWN_TYPE', count(*) FROM r WHERE unknown_type GROUP BY 1
