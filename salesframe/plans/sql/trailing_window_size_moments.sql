-- Per state, window date and size: quantity, lines and population variance of amounts over
-- the trailing window (days t+1 .. t+width fed by a line of day t).
WITH b AS (
  SELECT upper(regexp_replace(ship_state, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS state,
         CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}')
              THEN try_cast('20' || split_part(order_date, '-', 3) || '-' || lpad(split_part(order_date, '-', 1), 2, '0')
                            || '-' || lpad(split_part(order_date, '-', 2), 2, '0') AS DATE) END AS d,
         coalesce(regexp_replace(size, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS size,
         qty, round(amount * 100)::HUGEINT AS cents
  FROM order_lines
  WHERE ship_state IS NOT NULL
    AND regexp_replace(ship_state, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
    AND contains(status, 'Shipped') AND qty > 0 AND amount > 0 AND NOT isnan(amount)
),
w AS (SELECT state, CASE WHEN count(*) > 10000 THEN 5 ELSE 10 END AS width FROM b GROUP BY state),
f AS (
  SELECT b.state, CAST(b.d + CAST(r.k AS INTEGER) AS DATE) AS window_date, b.size, b.qty, b.cents
  FROM b JOIN w ON b.state = w.state CROSS JOIN range(1, 11) r(k)
  WHERE b.d IS NOT NULL AND r.k <= w.width
)
SELECT state, window_date, size, sum(qty)::BIGINT AS qty_sum,
       (count(*) * sum(cents * cents) - sum(cents) * sum(cents))::DOUBLE
         / (count(*) * count(*))::DOUBLE / 10000.0 AS amount_var_pop,
       count(*) AS lines
FROM f GROUP BY state, window_date, size
