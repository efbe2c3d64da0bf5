-- Quantity total and amount moments of bought lines per state, real order day and size.
WITH b AS (
  SELECT upper(regexp_replace(ship_state, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS state,
         CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}')
              THEN try_cast('20' || split_part(order_date, '-', 3) || '-' || lpad(split_part(order_date, '-', 1), 2, '0')
                            || '-' || lpad(split_part(order_date, '-', 2), 2, '0') AS DATE) END AS d,
         coalesce(regexp_replace(size, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS size,
         qty, amount
  FROM order_lines
  WHERE ship_state IS NOT NULL
    AND regexp_replace(ship_state, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
    AND contains(status, 'Shipped') AND qty > 0 AND amount > 0 AND NOT isnan(amount)
)
SELECT state, d AS order_date, size, sum(qty)::BIGINT AS qty_sum, sum(amount) AS amount_sum,
       sum(amount * amount) AS amount_sq_sum, count(*) AS lines
FROM b WHERE d IS NOT NULL GROUP BY state, d, size
