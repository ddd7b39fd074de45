-- The facts, with the net amount also counted to 6 decimals.
SELECT *, net_amount::VARCHAR::DECIMAL(38, 6) AS net, payment_status = 'success' AS is_paid
FROM order_facts
