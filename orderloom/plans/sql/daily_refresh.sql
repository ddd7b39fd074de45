WITH lines AS (
    SELECT *,
           if(payment_status = 'success', quantity, 0) AS units,
           if(payment_status = 'success', net_amount::VARCHAR::DECIMAL(38, 6), 0) AS net
    FROM incremental_order_facts
)
SELECT product_id, product_name, category, sub_category, brand,
       margin_pct, is_low_stock, qty_on_hand, reorder_level, warehouse_code,
       sum(units)::BIGINT AS total_units_sold,
       sum(net)::DOUBLE AS total_net_revenue,
       sum(discount_pct::VARCHAR::DECIMAL(38, 12))::VARCHAR::DOUBLE / count(discount_pct)
           AS avg_discount_pct,
       (rank() OVER (PARTITION BY category ORDER BY sum(net) DESC NULLS FIRST))::INT AS revenue_rank
FROM lines
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10
