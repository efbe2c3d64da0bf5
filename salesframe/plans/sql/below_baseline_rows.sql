-- Promoted Standard lines priced strictly below the merchant-shipped mean of the same raw state.
WITH base AS (
  SELECT ship_state, avg(amount) AS baseline, count(*) AS n,
         sum(CAST(amount AS DECIMAL(38, 2))) AS s
  FROM order_lines
  WHERE fulfilment = 'Merchant' AND courier_status = 'Shipped' AND amount IS NOT NULL AND NOT isnan(amount)
  GROUP BY ship_state
),
p AS (
  SELECT line_index, ship_state, ship_city, status, amount,
         len(list_filter(string_split(promotion_ids, ','), lambda x: NOT contains(lower(x), 'amazon'))) AS valid_promos
  FROM order_lines
  WHERE ship_service_level = 'Standard' AND promotion_ids IS NOT NULL
    AND amount IS NOT NULL AND NOT isnan(amount)
)
SELECT p.line_index, p.ship_state, p.ship_city, p.status, p.amount, base.baseline
FROM p JOIN base ON p.ship_state = base.ship_state
WHERE p.valid_promos >= 3 AND CAST(p.amount AS DECIMAL(38, 2)) * base.n < base.s
