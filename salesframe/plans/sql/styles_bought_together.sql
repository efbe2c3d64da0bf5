-- Pairs of styles that share an order, and their lift.
WITH o AS (
  SELECT DISTINCT order_id, regexp_replace(style, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS style
  FROM order_lines
  WHERE ship_state IS NOT NULL AND regexp_replace(ship_state, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
    AND contains(status, 'Shipped') AND qty > 0 AND amount > 0 AND NOT isnan(amount)
    AND regexp_replace(style, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
),
s AS (SELECT style, count(*) AS n FROM o GROUP BY style),
p AS (
  SELECT a.style AS style_a, b.style AS style_b, count(*) AS orders_both
  FROM o a JOIN o b ON a.order_id = b.order_id AND a.style < b.style GROUP BY ALL
)
SELECT style_a, style_b, orders_both, x.n AS orders_a, y.n AS orders_b,
       orders_both::DOUBLE * (SELECT count(DISTINCT order_id) FROM o) / (x.n::DOUBLE * y.n) AS lift
FROM p JOIN s x ON x.style = style_a JOIN s y ON y.style = style_b
