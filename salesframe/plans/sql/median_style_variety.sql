-- Exact median over styles of the distinct large-size SKU count, per month and trimmed state.
WITH t AS (
  SELECT order_date,
         regexp_replace(ship_state, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS state,
         regexp_replace(size, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS size,
         coalesce(regexp_replace(style, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS style,
         coalesce(regexp_replace(sku, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS sku
  FROM order_lines
),
k AS (
  SELECT CASE WHEN regexp_full_match(split_part(order_date, '-', 1), '[+-]?[0-9]+')
              THEN try_cast(split_part(order_date, '-', 1) AS INTEGER) END AS month,
         state, style, sku
  FROM t
  WHERE state IS NOT NULL AND state <> ''
    AND ((contains(size, 'XL') AND size <> 'XL') OR size = 'Free')
),
v AS (
  SELECT month, state, style, count(DISTINCT sku) AS skus FROM k WHERE month IS NOT NULL
  GROUP BY month, state, style
)
SELECT month, state, quantile_cont(skus, 0.5)::DOUBLE AS median_variety FROM v GROUP BY month, state
