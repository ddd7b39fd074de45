WITH lines AS (
    SELECT *,
           EXISTS (
               SELECT 1 FROM current_events AS events
               WHERE events.event_type = 'order_cancelled' AND events.order_id = paid_lines.order_id
           ) AS is_cancelled
    FROM paid_lines
)
SELECT date_trunc('month', order_date)::DATE AS order_month,
       currency_code,
       count(DISTINCT order_id) AS paid_orders,
       count(DISTINCT order_id) FILTER (is_cancelled) AS cancelled_orders,
       ifnull(sum(net), 0)::DOUBLE AS paid_revenue,
       ifnull(sum(net) FILTER (is_cancelled), 0)::DOUBLE AS cancelled_revenue,
       ifnull(sum(net) FILTER (NOT is_cancelled), 0)::DOUBLE AS kept_revenue
FROM lines
GROUP BY ALL
