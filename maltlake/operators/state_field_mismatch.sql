-- Disagreeing cleaned state fields.
SELECT STATE, STATE_PROVINCE, count(*) AS ROWS FROM (
  SELECT coalesce(upper(replace(trim(state, ' '), 'ß', 'SS')), 'UNKNOWN') AS STATE, coalesce(upper(replace(trim(state_province, ' '), 'ß', 'SS')), 'UNKNOWN') AS STATE_PROVINCE FROM brewery_feed WHERE id IS NOT NULL AND id <> ''
) WHERE STATE <> STATE_PROVINCE GROUP BY ALL
