-- Bought totals by calendar month, category and state with all subtotals.
WITH b AS (
  SELECT *, upper(regexp_replace(ship_state, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS state,
         CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}')
              THEN try_cast('20' || split_part(order_date, '-', 3) || '-' || lpad(split_part(order_date, '-', 1), 2, '0')
                            || '-' || lpad(split_part(order_date, '-', 2), 2, '0') AS DATE) END AS d
  FROM order_lines
  WHERE ship_state IS NOT NULL AND regexp_replace(ship_state, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
    AND contains(status, 'Shipped') AND qty > 0 AND amount > 0 AND NOT isnan(amount)
)
SELECT CAST(date_trunc('month', d) AS DATE) AS month_start, category, state,
       count(*) AS bought_lines, sum(qty)::BIGINT AS qty_sum, sum(amount) AS amount_sum
FROM b WHERE d IS NOT NULL
GROUP BY ROLLUP (CAST(date_trunc('month', d) AS DATE), category, state)
HAVING count(*) > 0
