WITH lines AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM paid_lines
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY ALL)
SELECT cohort_month,
       date_diff('month', cohort_month, order_date)::INT AS month_offset,
       cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size * 100 AS retention_pct,
       ifnull(sum(net), 0)::DOUBLE AS net_revenue
FROM lines
JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month_offset, cohort_size
