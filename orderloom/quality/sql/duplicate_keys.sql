SELECT *, count(*) AS row_count
FROM (
    SELECT 'order_lines' AS dataset, 'event_id' AS key_column, event_id AS key_value FROM order_lines
    UNION ALL
    SELECT 'product_master', 'product_id', product_id FROM product_master
    UNION ALL
    SELECT 'order_facts', 'order_line_key', order_line_key FROM order_facts
    UNION ALL
    SELECT 'customer_dimension', 'customer_id', customer_id FROM customer_dimension
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
