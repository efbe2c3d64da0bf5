-- Merchant-fulfilled, courier-shipped lines with a real amount.
SELECT line_index, ship_state, amount FROM order_lines
WHERE fulfilment = 'Merchant' AND courier_status = 'Shipped' AND amount IS NOT NULL AND NOT isnan(amount)
