WITH lines AS (SELECT *, date_trunc('month', order_date) AS month FROM measured_facts),
months AS (
    SELECT month,
           count(DISTINCT order_id) FILTER (is_paid) AS total_orders,
           sum(if(is_paid, gross_amount, 0)) AS total_gross_revenue,
           sum(if(is_paid, net, 0))::DOUBLE AS total_net_revenue,
           sum(if(is_paid, gross_amount - net, 0))::DOUBLE AS total_discount_given,
           sum(discount_pct::VARCHAR::DECIMAL(38, 12))::VARCHAR::DOUBLE / count(discount_pct)
               AS avg_discount_pct
    FROM lines
    GROUP BY month
)
SELECT year(month)::INT AS order_year,
       month(month)::INT AS order_month,
       * EXCLUDE (month),
       (
           SELECT category FROM lines WHERE lines.month = months.month AND is_paid
           GROUP BY category ORDER BY sum(net) DESC NULLS FIRST, category NULLS LAST LIMIT 1
       ) AS top_category,
       (
           SELECT channel FROM lines WHERE lines.month = months.month
           GROUP BY channel ORDER BY count(DISTINCT order_id) DESC, channel NULLS LAST LIMIT 1
       ) AS top_channel
FROM months
