WITH sales AS (
    SELECT product_id, sum(quantity) AS units
    FROM paid_lines
    WHERE order_date BETWEEN DATE '2025-06-03' AND DATE '2025-06-30'
    GROUP BY ALL
)
SELECT product_id, warehouse_code, qty_on_hand, reorder_level, is_low_stock,
       ifnull(units, 0)::BIGINT AS units_28d,
       if(units > 0, qty_on_hand::DOUBLE * 28 / units, NULL) AS days_of_cover,
       is_low_stock OR ifnull(days_of_cover < 14, false) AS needs_restock
FROM product_master
LEFT JOIN sales USING (product_id)
WHERE product_id IS NOT NULL
