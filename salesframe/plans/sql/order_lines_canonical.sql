-- Typed canonical projection of every sale-report line.
SELECT line_index, order_id,
       CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}')
            THEN try_cast('20' || split_part(order_date, '-', 3) || '-' || lpad(split_part(order_date, '-', 1), 2, '0')
                          || '-' || lpad(split_part(order_date, '-', 2), 2, '0') AS DATE) END AS order_date,
       month(CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}')
            THEN try_cast('20' || split_part(order_date, '-', 3) || '-' || lpad(split_part(order_date, '-', 1), 2, '0')
                          || '-' || lpad(split_part(order_date, '-', 2), 2, '0') AS DATE) END)::INTEGER AS month,
       status, fulfilment, ship_service_level AS service_level, style, sku, size, courier_status, qty,
       CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
       ship_city AS city, ship_state AS state,
       string_split(promotion_ids, ',') AS promotion_ids, exported_at
FROM order_lines
