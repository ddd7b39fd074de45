WITH entries AS (
    SELECT DISTINCT customer_id, product_id, occurred_at AS added_at
    FROM order_lines
    WHERE event_type = 'add_to_cart'
      AND customer_id IS NOT NULL AND product_id IS NOT NULL AND occurred_at IS NOT NULL
)
SELECT entries.*, min(occurred_at) AS next_order_at
FROM entries
LEFT JOIN placed_lines AS lines
    ON lines.customer_id = entries.customer_id AND lines.product_id = entries.product_id
    AND occurred_at >= added_at
GROUP BY ALL
HAVING next_order_at IS NULL OR next_order_at > added_at + INTERVAL 24 HOUR
