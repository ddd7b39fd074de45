WITH totals AS (
    SELECT customer_id, customer_name, email, phone, customer_tier, city, country_code,
           count(DISTINCT order_id) FILTER (is_paid) AS total_orders,
           sum(gross_amount) FILTER (is_paid) AS total_gross_revenue,
           (sum(net) FILTER (is_paid))::DOUBLE AS total_net_revenue,
           (sum(net) FILTER (is_paid) * 1000000)::HUGEINT AS millionths,
           max(order_date) AS last_order_date,
           count(DISTINCT order_id) AS placed
    FROM placed_lines
    GROUP BY ALL
)
SELECT * EXCLUDE (millionths, last_order_date, placed),
       sign(millionths) * ((abs(millionths) + 5000 * total_orders) // nullif(10000 * total_orders, 0)) / 100
           AS avg_order_value,
       (DATE '2025-07-01' - last_order_date)::INT AS days_since_last_order,
       CASE WHEN placed >= 10 THEN 'Platinum'
            WHEN placed >= 5 THEN 'Gold'
            WHEN placed >= 2 THEN 'Silver'
            ELSE 'Bronze'
       END AS customer_segment
FROM totals
