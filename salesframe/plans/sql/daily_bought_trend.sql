-- Bought totals per state and calendar day with the means of the 7 days before.
WITH b AS (
  SELECT *, upper(regexp_replace(ship_state, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS state,
         CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}')
              THEN try_cast('20' || split_part(order_date, '-', 3) || '-' || lpad(split_part(order_date, '-', 1), 2, '0')
                            || '-' || lpad(split_part(order_date, '-', 2), 2, '0') AS DATE) END AS d
  FROM order_lines
  WHERE ship_state IS NOT NULL AND regexp_replace(ship_state, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
    AND contains(status, 'Shipped') AND qty > 0 AND amount > 0 AND NOT isnan(amount)
),
cal AS (
  SELECT state, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS order_date
  FROM b WHERE d IS NOT NULL GROUP BY state
),
t AS (
  SELECT cal.state, cal.order_date, coalesce(sum(qty), 0)::BIGINT AS qty_sum, coalesce(sum(amount), 0) AS amount_sum
  FROM cal LEFT JOIN b ON b.state = cal.state AND b.d = cal.order_date GROUP BY ALL
)
SELECT a.state, a.order_date, a.qty_sum, a.amount_sum, avg(p.qty_sum) AS qty_mean_7d, avg(p.amount_sum) AS amount_mean_7d
FROM t a LEFT JOIN t p ON p.state = a.state AND p.order_date BETWEEN a.order_date - 7 AND a.order_date - 1
GROUP BY ALL
