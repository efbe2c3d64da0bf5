-- Raw state spellings with their trimmed and upper-cased forms and line counts.
SELECT ship_state,
       regexp_replace(ship_state, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed,
       upper(regexp_replace(ship_state, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS normalized,
       count(*) AS lines
FROM order_lines WHERE ship_state IS NOT NULL GROUP BY ship_state
