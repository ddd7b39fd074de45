SELECT * REPLACE ('Customer_' || customer_id AS customer_name) FROM order_lines
