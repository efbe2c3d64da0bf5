-- Shipped and returned lines per SKU and month of year.
WITH s AS (
  SELECT sku, status,
         month(CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}')
              THEN try_cast('20' || split_part(order_date, '-', 3) || '-' || lpad(split_part(order_date, '-', 1), 2, '0')
                            || '-' || lpad(split_part(order_date, '-', 2), 2, '0') AS DATE) END) AS month
  FROM order_lines WHERE contains(status, 'Shipped')
)
SELECT sku, month, count(*) AS shipped_lines, count(*) FILTER (contains(status, 'Return')) AS returned_lines,
       100.0 * count(*) FILTER (contains(status, 'Return')) / count(*) AS returned_pct
FROM s WHERE sku IS NOT NULL AND month IS NOT NULL GROUP BY ALL
