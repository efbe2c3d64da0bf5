-- Mean merchant-shipped amount per raw state text.
SELECT ship_state, avg(amount) AS baseline, count(*) AS lines FROM order_lines
WHERE fulfilment = 'Merchant' AND courier_status = 'Shipped' AND amount IS NOT NULL AND NOT isnan(amount)
GROUP BY ship_state
