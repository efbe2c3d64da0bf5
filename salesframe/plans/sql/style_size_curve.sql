-- Bought quantity per trimmed style and size and its share of the style's bought quantity.
WITH b AS (
  SELECT coalesce(regexp_replace(style, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS style,
         coalesce(regexp_replace(size, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS size,
         qty
  FROM order_lines
  WHERE ship_state IS NOT NULL
    AND regexp_replace(ship_state, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
    AND contains(status, 'Shipped') AND qty > 0 AND amount > 0 AND NOT isnan(amount)
),
g AS (SELECT style, size, sum(qty) AS qty_sum FROM b GROUP BY style, size)
SELECT style, size, qty_sum, qty_sum / sum(qty_sum) OVER (PARTITION BY style) AS qty_share
FROM g
