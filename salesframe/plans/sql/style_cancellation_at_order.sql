-- Per line with a style and a readable order day: other lines of the style exported before that day
-- began, and the share of them that was cancelled by the events received until then.
WITH l AS (
  SELECT DISTINCT ON (line_index) line_index, order_id, sku, status, exported_at,
         trim(style, (SELECT string_agg(chr(CAST(i AS INTEGER)), '') FROM range(1, 33) t(i))) AS style,
         CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}')
              THEN try_cast('20' || split_part(order_date, '-', 3) || '-' || lpad(split_part(order_date, '-', 1), 2, '0')
                            || '-' || lpad(split_part(order_date, '-', 2), 2, '0') AS DATE) END AS d
  FROM order_lines
),
asked AS (SELECT line_index, style, timezone('UTC', CAST(d AS TIMESTAMP)) AS t FROM l WHERE d IS NOT NULL AND style <> ''),
days AS (SELECT DISTINCT style, t FROM asked),
then_known AS (
  SELECT days.style, days.t, o.line_index, o.status AS exported, max_by(struct_pack(s := e.status), (e.updated_at, e.update_id)) FILTER (WHERE e.update_id IS NOT NULL) AS heard
  FROM days JOIN l o ON o.style = days.style AND o.exported_at < days.t
  LEFT JOIN status_updates e ON e.order_id = o.order_id AND e.sku = o.sku AND e.received_at < days.t
  GROUP BY ALL
),
judged AS (
  SELECT style, t, line_index, coalesce(CASE WHEN heard IS NOT NULL THEN heard.s ELSE exported END = 'Cancelled', false) AS cancelled
  FROM then_known
)
SELECT a.line_index, count(j.line_index) AS known_lines,
       100.0 * count_if(j.cancelled) / nullif(count(j.line_index), 0) AS cancelled_pct
FROM asked a LEFT JOIN judged j ON j.style = a.style AND j.t = a.t AND j.line_index <> a.line_index
GROUP BY a.line_index
