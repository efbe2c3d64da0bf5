-- Number of real amounts and their population standard deviation (4 decimals) per SKU and month.
WITH k AS (
  SELECT sku, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
         month(CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}')
              THEN try_cast('20' || split_part(order_date, '-', 3) || '-' || lpad(split_part(order_date, '-', 1), 2, '0')
                            || '-' || lpad(split_part(order_date, '-', 2), 2, '0') AS DATE) END)::INTEGER AS month
  FROM order_lines
)
SELECT sku, month, count(amount) AS amounts, round(stddev_pop(amount), 4) AS std
FROM k WHERE sku IS NOT NULL AND month IS NOT NULL GROUP BY sku, month
