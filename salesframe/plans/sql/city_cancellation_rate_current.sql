-- City cancellation rates after the change feed replaced status and courier status.
WITH e AS (SELECT DISTINCT * FROM status_updates WHERE sku IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, sku ORDER BY updated_at DESC, update_id DESC) AS rn FROM e
),
w AS (SELECT * FROM r WHERE rn = 1),
cur AS (
  SELECT l.* REPLACE (
           CASE WHEN w.update_id IS NULL THEN l.status ELSE w.status END AS status,
           CASE WHEN w.update_id IS NULL THEN l.courier_status ELSE w.courier_status END AS courier_status)
  FROM order_lines l LEFT JOIN w ON l.order_id = w.order_id AND l.sku = w.sku
),
base AS (
  SELECT ship_state, count(*) AS n, sum(CAST(amount AS DECIMAL(38, 2))) AS s
  FROM cur
  WHERE fulfilment = 'Merchant' AND courier_status = 'Shipped' AND amount IS NOT NULL AND NOT isnan(amount)
  GROUP BY ship_state
),
p AS (
  SELECT ship_state, ship_city, status, amount,
         len(list_filter(string_split(promotion_ids, ','), lambda x: NOT contains(lower(x), 'amazon'))) AS valid_promos
  FROM cur
  WHERE ship_service_level = 'Standard' AND promotion_ids IS NOT NULL
    AND amount IS NOT NULL AND NOT isnan(amount)
)
SELECT p.ship_city,
       100.0 * sum(CASE WHEN p.status = 'Cancelled' THEN 1 ELSE 0 END) / count(*) AS cancelled_pct
FROM p JOIN base ON p.ship_state = base.ship_state
WHERE p.valid_promos >= 3 AND CAST(p.amount AS DECIMAL(38, 2)) * base.n < base.s
GROUP BY p.ship_city
