SELECT product_id, product_name, category, sub_category, brand,
       margin_pct, is_low_stock, qty_on_hand, reorder_level, warehouse_code,
       sum(if(is_paid, quantity, 0))::BIGINT AS total_units_sold,
       sum(if(is_paid, net, 0))::DOUBLE AS total_net_revenue,
       sum(discount_pct::VARCHAR::DECIMAL(38, 12))::VARCHAR::DOUBLE / count(discount_pct)
           AS avg_discount_pct,
       (rank() OVER (PARTITION BY category ORDER BY sum(if(is_paid, net, 0)) DESC NULLS FIRST))::INT
           AS revenue_rank
FROM measured_facts
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10
