-- Kept lines, cancelled lines and cancelled percentage per raw city among promoted Standard lines priced below their state's baseline.
WITH base AS (
  SELECT ship_state, count(*) AS n, sum(CAST(amount AS DECIMAL(38, 2))) AS s
  FROM order_lines
  WHERE fulfilment = 'Merchant' AND courier_status = 'Shipped' AND amount IS NOT NULL AND NOT isnan(amount)
  GROUP BY ship_state
),
p AS (
  SELECT ship_state, ship_city, status, amount,
         len(list_filter(string_split(promotion_ids, ','), lambda x: NOT contains(lower(x), 'amazon'))) AS valid_promos
  FROM order_lines
  WHERE ship_service_level = 'Standard' AND promotion_ids IS NOT NULL
    AND amount IS NOT NULL AND NOT isnan(amount)
)
SELECT p.ship_city,
       count(*) AS kept_lines,
       sum(CASE WHEN p.status = 'Cancelled' THEN 1 ELSE 0 END) AS cancelled_lines,
       100.0 * sum(CASE WHEN p.status = 'Cancelled' THEN 1 ELSE 0 END) / count(*) AS cancelled_pct
FROM p JOIN base ON p.ship_state = base.ship_state
WHERE p.valid_promos >= 3 AND CAST(p.amount AS DECIMAL(38, 2)) * base.n < base.s
GROUP BY p.ship_city
