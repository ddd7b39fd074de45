WITH attributes AS (
    SELECT product_id, product_name, category, sub_category, brand,
           margin_pct, is_low_stock, qty_on_hand, reorder_level, warehouse_code
    FROM product_master
)
SELECT * EXCLUDE (net, is_paid), ifnull(discount_pct > 0, false) AS is_discounted
FROM placed_lines
LEFT JOIN attributes USING (product_id)
