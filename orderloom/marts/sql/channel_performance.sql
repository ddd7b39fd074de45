WITH days AS (
    SELECT order_date,
           channel,
           count(DISTINCT order_id) AS orders,
           count(DISTINCT order_id) FILTER (is_paid) AS paid,
           count(DISTINCT order_id) FILTER (payment_status = 'failed') AS failed,
           sum(gross_amount) AS gross,
           sum(net) AS revenue,
           (sum(net) * 1000000)::HUGEINT AS millionths
    FROM measured_facts
    GROUP BY ALL
)
SELECT order_date,
       channel,
       orders AS total_orders,
       paid AS successful_orders,
       failed AS cancelled_orders,
       ((20000 * paid + orders) // nullif(2 * orders, 0)) / 100 AS success_rate_pct,
       gross AS total_gross_revenue,
       revenue::DOUBLE AS total_net_revenue,
       sign(millionths) * ((abs(millionths) + 5000 * orders) // nullif(10000 * orders, 0)) / 100
           AS avg_order_value,
       (
           SELECT payment_method
           FROM measured_facts AS lines
           WHERE lines.order_date = days.order_date AND lines.channel = days.channel
           GROUP BY payment_method ORDER BY count(*) DESC, payment_method NULLS LAST LIMIT 1
       ) AS most_used_payment_method
FROM days
