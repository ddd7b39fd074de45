WITH days AS (
    SELECT channel, order_date, ifnull(sum(net), 0) AS revenue
    FROM paid_lines
    WHERE order_date IS NOT NULL
    GROUP BY ALL
),
looking_back AS (
    SELECT today.*, today.order_date - earlier.order_date AS days_back, earlier.revenue AS revenue_then
    FROM days AS today
    JOIN days AS earlier
        ON earlier.channel IS NOT DISTINCT FROM today.channel
        AND today.order_date - earlier.order_date BETWEEN 0 AND 31
)
SELECT channel,
       order_date,
       revenue::DOUBLE AS net_revenue,
       (sum(revenue_then) FILTER (days_back < 7))::DOUBLE AS revenue_7d,
       (sum(revenue_then) FILTER (days_back < 28))::DOUBLE AS revenue_28d,
       (sum(revenue_then) FILTER (days_back < day(order_date)))::DOUBLE AS month_to_date,
       revenue::DOUBLE / nullif(sum(revenue_then) FILTER (days_back = 7), 0) AS week_ratio
FROM looking_back
GROUP BY channel, order_date, revenue
