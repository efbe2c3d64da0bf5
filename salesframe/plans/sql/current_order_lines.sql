-- Current status of every order line: the matching event with the latest updated_at
-- (ties: larger update_id) replaces status and courier status.
WITH e AS (SELECT DISTINCT * FROM status_updates WHERE sku IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, sku ORDER BY updated_at DESC, update_id DESC) AS rn FROM e
),
w AS (SELECT * FROM r WHERE rn = 1)
SELECT l.line_index, l.order_id, l.sku,
       CASE WHEN w.update_id IS NULL THEN l.status ELSE w.status END AS status,
       CASE WHEN w.update_id IS NULL THEN l.courier_status ELSE w.courier_status END AS courier_status,
       w.update_id AS applied_update_id
FROM order_lines l LEFT JOIN w ON l.order_id = w.order_id AND l.sku = w.sku
