-- Standard lines with at least three promotion tokens that do not name the platform.
WITH p AS (
  SELECT line_index, ship_state, ship_city, status,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
         len(list_filter(string_split(promotion_ids, ','), lambda x: NOT contains(lower(x), 'amazon')))::INTEGER AS valid_promos
  FROM order_lines
  WHERE ship_service_level = 'Standard' AND promotion_ids IS NOT NULL
)
SELECT * FROM p WHERE valid_promos >= 3
