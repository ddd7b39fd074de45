SELECT product_id,
       count(*) AS line_count,
       count(DISTINCT order_id) AS order_count,
       min(_loaded_at) AS first_loaded_at,
       ifnull(sum(net) FILTER (event_type = 'order_placed' AND payment_status = 'success'), 0)::DOUBLE
           AS paid_revenue
FROM (SELECT *, net_amount::VARCHAR::DECIMAL(38, 6) AS net FROM order_lines)
ANTI JOIN product_master USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY product_id
