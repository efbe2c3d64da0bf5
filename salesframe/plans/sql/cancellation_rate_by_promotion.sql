-- Lines carrying each promotion token (once per line, empty tokens skipped), how many are Cancelled, and the percentage.
WITH t AS (
  SELECT unnest(list_distinct(string_split(promotion_ids, ','))) AS promotion,
         CASE WHEN status = 'Cancelled' THEN 1 ELSE 0 END AS cancelled
  FROM order_lines
  WHERE promotion_ids IS NOT NULL
)
SELECT promotion, count(*) AS lines, sum(cancelled) AS cancelled_lines,
       100.0 * sum(cancelled) / count(*) AS cancelled_pct
FROM t
WHERE promotion <> ''
GROUP BY promotion
