WITH buyers AS (
    SELECT customer_id,
           (DATE '2025-07-01' - max(order_date))::INT AS recency_days,
           count(DISTINCT order_id) AS orders,
           ifnull(sum(net), 0) AS spend
    FROM paid_lines
    WHERE customer_id IS NOT NULL AND order_date <= DATE '2025-07-01'
    GROUP BY customer_id
)
SELECT * EXCLUDE (spend),
       spend::DOUBLE AS net_revenue,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
