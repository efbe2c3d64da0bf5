-- Best-selling size per state over all bought lines, with the same tie-breaks as the window report.
WITH b AS (
  SELECT upper(regexp_replace(ship_state, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS state,
         coalesce(regexp_replace(size, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS size,
         qty, round(amount * 100)::HUGEINT AS cents
  FROM order_lines
  WHERE ship_state IS NOT NULL
    AND regexp_replace(ship_state, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
    AND contains(status, 'Shipped') AND qty > 0 AND amount > 0 AND NOT isnan(amount)
),
g AS (
  SELECT state, size, sum(qty) AS q, count(*)::HUGEINT AS n,
         count(*) * sum(cents * cents) - sum(cents) * sum(cents) AS num,
         coalesce(list_position(['XS','S','M','L','XL','XXL','3XL','4XL','5XL','6XL','Free'], size), 12) AS rk
  FROM b GROUP BY state, size
)
SELECT a.state, a.size AS best_size, a.q::BIGINT AS qty_sum
FROM g a
WHERE NOT EXISTS (
  SELECT 1 FROM g o
  WHERE o.state = a.state AND o.size <> a.size
    AND (o.q > a.q
         OR (o.q = a.q AND o.num * a.n * a.n < a.num * o.n * o.n)
         OR (o.q = a.q AND o.num * a.n * a.n = a.num * o.n * o.n
             AND (o.rk < a.rk OR (o.rk = a.rk AND o.size < a.size))))
)
