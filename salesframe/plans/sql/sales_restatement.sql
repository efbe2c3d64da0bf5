-- Per order month and later month start: lines exported before it, with the status that the events
-- received before it give them, their bought amount and their cancelled share.
WITH l AS (
  SELECT row_number() OVER () AS n, *, date_trunc('month',
         CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}')
              THEN try_cast('20' || split_part(order_date, '-', 3) || '-' || lpad(split_part(order_date, '-', 1), 2, '0')
                            || '-' || lpad(split_part(order_date, '-', 2), 2, '0') AS DATE) END) AS month_start
  FROM order_lines
),
last AS (SELECT greatest((SELECT max(exported_at) FROM order_lines), (SELECT max(received_at) FROM status_updates)) AS t),
m AS (
  SELECT CAST(x AS DATE) AS as_of, timezone('UTC', x) AS t
  FROM (SELECT unnest(generate_series(TIMESTAMP '2000-01-01', timezone('UTC', t), INTERVAL 1 MONTH)) AS x FROM last)
),
k AS (
  SELECT l.n, l.month_start, m.as_of, l.status AS exported, l.qty, l.amount, l.ship_state,
         max_by(struct_pack(s := e.status), (e.updated_at, e.update_id)) FILTER (WHERE e.update_id IS NOT NULL) AS heard
  FROM l JOIN m ON m.as_of > l.month_start AND l.exported_at < m.t
  LEFT JOIN status_updates e ON e.order_id = l.order_id AND e.sku = l.sku AND e.received_at < m.t
  GROUP BY ALL
),
j AS (SELECT *, CASE WHEN heard IS NOT NULL THEN heard.s ELSE exported END AS status_then FROM k)
SELECT CAST(month_start AS DATE) AS month_start, as_of, count(*) AS known_lines,
       coalesce(sum(amount) FILTER (WHERE regexp_matches(coalesce(ship_state, ''), '[^\x00-\x20]')
                AND contains(status_then, 'Shipped') AND qty > 0 AND amount > 0 AND NOT isnan(amount)), 0) AS bought_amount,
       100.0 * count_if(status_then = 'Cancelled') / count(*) AS cancelled_pct
FROM j GROUP BY month_start, as_of
