-- Descending promotion-count rank of each line within its SKU-month group, with the group size.
WITH k AS (
  SELECT sku,
         month(CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}')
              THEN try_cast('20' || split_part(order_date, '-', 3) || '-' || lpad(split_part(order_date, '-', 1), 2, '0')
                            || '-' || lpad(split_part(order_date, '-', 2), 2, '0') AS DATE) END)::INTEGER AS month,
         coalesce(len(string_split(promotion_ids, ',')), 0)::INTEGER AS promo_count
  FROM order_lines
)
SELECT sku, month,
       row_number() OVER (PARTITION BY sku, month ORDER BY promo_count DESC)::INTEGER AS row_rank,
       promo_count,
       count(*) OVER (PARTITION BY sku, month) AS group_lines
FROM k WHERE sku IS NOT NULL AND month IS NOT NULL
