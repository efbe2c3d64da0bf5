-- Cancelled percentage of all lines per raw state text.
SELECT ship_state, count(*) AS lines,
       100.0 * sum(CASE WHEN status = 'Cancelled' THEN 1 ELSE 0 END) / count(*) AS cancelled_pct
FROM order_lines GROUP BY ship_state
