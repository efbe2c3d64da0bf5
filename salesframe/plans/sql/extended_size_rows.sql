-- Extra-large and free-size lines with a state, keyed by leading month field, state, style and SKU.
WITH t AS (
  SELECT line_index, order_date,
         regexp_replace(ship_state, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS state,
         regexp_replace(size, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS size,
         coalesce(regexp_replace(style, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS style,
         coalesce(regexp_replace(sku, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS sku
  FROM order_lines
)
SELECT line_index,
       CASE WHEN regexp_full_match(split_part(order_date, '-', 1), '[+-]?[0-9]+')
            THEN try_cast(split_part(order_date, '-', 1) AS INTEGER) END AS month,
       state, style, sku
FROM t
WHERE state IS NOT NULL AND state <> ''
  AND ((contains(size, 'XL') AND size <> 'XL') OR size = 'Free')
  AND month IS NOT NULL
