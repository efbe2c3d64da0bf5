-- Best-selling size per state and trailing-window date: most quantity, then lowest exact
-- population variance of amounts, then size-chart order, unknown sizes last by text.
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
),
g AS (
  SELECT state, window_date, size, sum(qty) AS q, count(*)::HUGEINT AS n,
         count(*) * sum(cents * cents) - sum(cents) * sum(cents) AS num,
         coalesce(list_position(['XS','S','M','L','XL','XXL','3XL','4XL','5XL','6XL','Free'], size), 12) AS rk
  FROM f GROUP BY state, window_date, size
)
SELECT a.state, a.window_date, a.size AS best_size
FROM g a
WHERE NOT EXISTS (
  SELECT 1 FROM g o
  WHERE o.state = a.state AND o.window_date = a.window_date AND o.size <> a.size
    AND (o.q > a.q
         OR (o.q = a.q AND o.num * a.n * a.n < a.num * o.n * o.n)
         OR (o.q = a.q AND o.num * a.n * a.n = a.num * o.n * o.n
             AND (o.rk < a.rk OR (o.rk = a.rk AND o.size < a.size))))
)
