-- Each bought line with its state's window width: 5 for states above 10000 bought lines, else 10.
WITH b AS (
  SELECT line_index, upper(regexp_replace(ship_state, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS state
  FROM order_lines
  WHERE ship_state IS NOT NULL
    AND regexp_replace(ship_state, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
    AND contains(status, 'Shipped') AND qty > 0 AND amount > 0 AND NOT isnan(amount)
)
SELECT line_index, state, (CASE WHEN count(*) OVER (PARTITION BY state) > 10000 THEN 5 ELSE 10 END)::INTEGER AS width
FROM b
