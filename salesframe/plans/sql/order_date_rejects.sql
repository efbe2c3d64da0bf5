-- Lines whose order-date text is present but is not a real M-d-yy day.
SELECT line_index, order_id, order_date FROM order_lines
WHERE order_date IS NOT NULL
  AND (NOT regexp_full_match(order_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}')
       OR try_cast('20' || split_part(order_date, '-', 3) || '-' || lpad(split_part(order_date, '-', 1), 2, '0')
                   || '-' || lpad(split_part(order_date, '-', 2), 2, '0') AS DATE) IS NULL)
