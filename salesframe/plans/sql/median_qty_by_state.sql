-- Exact median quantity of bought lines per normalised state.
WITH b AS (
  SELECT upper(regexp_replace(ship_state, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS state, qty
  FROM order_lines
  WHERE ship_state IS NOT NULL
    AND regexp_replace(ship_state, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
    AND contains(status, 'Shipped') AND qty > 0 AND amount > 0 AND NOT isnan(amount)
)
SELECT state, quantile_cont(qty, 0.5)::DOUBLE AS median_qty FROM b GROUP BY state
