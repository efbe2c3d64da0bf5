-- Periods of one status per order line: the exported status until the first event, then
-- each event's status until the next; neighbouring equal statuses are one period.
WITH l AS (SELECT DISTINCT ON (line_index) line_index, order_id, sku, status FROM order_lines),
e AS (
  SELECT order_id, sku, updated_at, status FROM status_updates WHERE sku IS NOT NULL AND updated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, sku, updated_at ORDER BY update_id DESC) = 1
),
c AS (
  SELECT line_index, status, CAST(NULL AS TIMESTAMP) AS valid_from FROM l
  UNION ALL
  SELECT l.line_index, e.status, CAST(e.updated_at AS TIMESTAMP) FROM l JOIN e ON l.order_id = e.order_id AND l.sku = e.sku
),
p AS (
  SELECT *, lag(status) OVER w AS before, row_number() OVER w AS n FROM c
  WINDOW w AS (PARTITION BY line_index ORDER BY valid_from NULLS FIRST)
)
SELECT line_index, status, valid_from,
       lead(valid_from) OVER (PARTITION BY line_index ORDER BY valid_from NULLS FIRST) AS valid_to
FROM p WHERE n = 1 OR status IS DISTINCT FROM before
