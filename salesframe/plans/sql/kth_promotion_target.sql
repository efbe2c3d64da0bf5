-- Promotion count of the 5th line (or the last line) of each SKU-month group by descending count.
WITH k AS (
  SELECT sku,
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
)
SELECT sku, month, promo_count AS target_count, group_lines FROM r
WHERE rn = least(5, group_lines)
