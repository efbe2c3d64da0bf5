-- Distinct change-feed events whose (order_id, sku) names no order line.
SELECT DISTINCT u.update_id, u.order_id, u.sku, u.status, u.updated_at
FROM status_updates u
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = u.order_id AND l.sku = u.sku)
