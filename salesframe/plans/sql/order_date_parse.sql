-- How each distinct order-date text reads as M-d-yy, its leading month field and the re-formatted day.
WITH t AS (SELECT DISTINCT order_date FROM order_lines WHERE order_date IS NOT NULL),
p AS (
  SELECT order_date,
         CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}')
              THEN try_cast('20' || split_part(order_date, '-', 3) || '-' || lpad(split_part(order_date, '-', 1), 2, '0')
                            || '-' || lpad(split_part(order_date, '-', 2), 2, '0') AS DATE) END AS order_date_value
  FROM t
)
SELECT order_date, order_date_value, month(order_date_value)::INTEGER AS month,
       CASE WHEN regexp_full_match(split_part(order_date, '-', 1), '[+-]?[0-9]+')
            THEN try_cast(split_part(order_date, '-', 1) AS INTEGER) END AS text_month,
       strftime(order_date_value, '%m-%d-%y') AS formatted
FROM p
