-- Population standard deviation (4 decimals) of amounts of lines tied at the 5th highest
-- promotion count of each SKU-month group.
WITH k AS (
  SELECT sku, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
         month(CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}')
              THEN try_cast('20' || split_part(order_date, '-', 3) || '-' || lpad(split_part(order_date, '-', 1), 2, '0')
                            || '-' || lpad(split_part(order_date, '-', 2), 2, '0') AS DATE) END)::INTEGER AS month,
         coalesce(len(string_split(promotion_ids, ',')), 0)::INTEGER AS promo_count
  FROM order_lines
),
r AS (
  SELECT sku, month, promo_count,
         row_number() OVER (PARTITION BY sku, month ORDER BY promo_count DESC) AS rn,
         count(*) OVER (PARTITION BY sku, month) AS group_lines
  FROM k WHERE sku IS NOT NULL AND month IS NOT NULL
),
t AS (SELECT sku, month, promo_count AS target FROM r WHERE rn = least(5, group_lines))
SELECT t.sku, t.month, round(stddev_pop(k.amount), 4) AS std
FROM t LEFT JOIN k ON k.sku = t.sku AND k.month = t.month AND k.promo_count = t.target
GROUP BY t.sku, t.month
