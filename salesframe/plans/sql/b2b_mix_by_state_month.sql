-- Business buyers' share of bought lines and amount per state and month of year.
WITH b AS (
  SELECT *, upper(regexp_replace(ship_state, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS state,
         CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}')
              THEN try_cast('20' || split_part(order_date, '-', 3) || '-' || lpad(split_part(order_date, '-', 1), 2, '0')
                            || '-' || lpad(split_part(order_date, '-', 2), 2, '0') AS DATE) END AS d
  FROM order_lines
  WHERE ship_state IS NOT NULL AND regexp_replace(ship_state, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
    AND contains(status, 'Shipped') AND qty > 0 AND amount > 0 AND NOT isnan(amount)
)
SELECT state, month(d) AS month, count(*) AS bought_lines,
       100.0 * count(*) FILTER (b2b) / count(*) AS b2b_lines_pct,
       100.0 * coalesce(sum(amount) FILTER (b2b), 0) / sum(amount) AS b2b_amount_pct
FROM b WHERE d IS NOT NULL GROUP BY ALL
