-- Lines with a shipment after a cancellation and no return after that shipment: the first such
-- shipment and the last cancellation before it.  The exported status comes before all events.
WITH l AS (SELECT DISTINCT ON (line_index) line_index, order_id, sku, status FROM order_lines),
e AS (
  SELECT order_id, sku, updated_at, status FROM status_updates WHERE sku IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, sku, updated_at ORDER BY update_id DESC) = 1
),
s AS (
  SELECT line_index, order_id, sku, NULL AS moment, 0 AS n, status FROM l
  UNION ALL
  SELECT line_index, l.order_id, l.sku, updated_at, row_number() OVER (PARTITION BY line_index ORDER BY updated_at), e.status
  FROM l JOIN e ON e.order_id = l.order_id AND e.sku = l.sku
),
hit AS (
  SELECT a.* FROM s a
  WHERE contains(a.status, 'Shipped') AND NOT contains(a.status, 'Return')
    AND EXISTS (FROM s b WHERE b.line_index = a.line_index AND b.n < a.n AND b.status = 'Cancelled')
    AND NOT EXISTS (FROM s b WHERE b.line_index = a.line_index AND b.n > a.n AND contains(b.status, 'Return'))
  QUALIFY row_number() OVER (PARTITION BY a.line_index ORDER BY a.n) = 1
)
SELECT line_index, order_id, sku,
       (SELECT max_by(b.moment, b.n) FILTER (WHERE b.moment IS NOT NULL) FROM s b WHERE b.line_index = hit.line_index AND b.n < hit.n AND b.status = 'Cancelled') AS cancelled_at,
       moment AS shipped_at
FROM hit
