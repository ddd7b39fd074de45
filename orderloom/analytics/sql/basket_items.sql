SELECT DISTINCT order_id, product_id FROM paid_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL
