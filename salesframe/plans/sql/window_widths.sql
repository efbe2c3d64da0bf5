-- Bought lines per normalised state and the trailing-window width (5 above 10000 lines, else 10).
WITH b AS (
  SELECT upper(regexp_replace(ship_state, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS state
  FROM order_lines
  WHERE ship_state IS NOT NULL
    AND regexp_replace(ship_state, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
    AND contains(status, 'Shipped') AND qty > 0 AND amount > 0 AND NOT isnan(amount)
)
SELECT state, count(*) AS bought_lines, CASE WHEN count(*) > 10000 THEN 5 ELSE 10 END AS width
FROM b GROUP BY state
