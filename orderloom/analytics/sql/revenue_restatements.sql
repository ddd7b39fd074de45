-- Every close is worked out on its own, from the rows that had landed before it.
WITH closes AS (
    SELECT min(run_at) AS closed_at FROM production_runs GROUP BY date_trunc('month', run_at)
),
versions AS (
    SELECT closed_at, max(delivery) AS delivery
    FROM closes
    JOIN numbered_deliveries ON _loaded_at < closed_at
    GROUP BY closed_at, event_id
),
standing AS (
    SELECT closed_at,
           date_trunc('month', order_date)::DATE AS order_month,
           currency_code,
           count(*) AS lines,
           sum(((quantity::DECIMAL(20, 0) * unit_price)::VARCHAR::DOUBLE
                * (1 - ifnull(discount_pct, 0) / 100))::VARCHAR::DECIMAL(38, 6)) AS revenue
    FROM versions
    JOIN all_delivered_items USING (delivery)
    WHERE event_type = 'order_placed' AND payment_status = 'success'
    GROUP BY ALL
),
calendar AS (
    SELECT DISTINCT closes.closed_at, order_month, currency_code
    FROM standing
    JOIN closes ON closes.closed_at >= standing.closed_at
)
SELECT calendar.*,
       ifnull(lines, 0) AS paid_lines,
       ifnull(revenue, 0)::DOUBLE AS net_revenue,
       (ifnull(revenue, 0) - lag(ifnull(revenue, 0), 1, 0) OVER (
           PARTITION BY calendar.order_month, calendar.currency_code ORDER BY calendar.closed_at
       ))::DOUBLE AS revenue_change
FROM calendar
LEFT JOIN standing
    ON standing.closed_at = calendar.closed_at
    AND standing.order_month IS NOT DISTINCT FROM calendar.order_month
    AND standing.currency_code IS NOT DISTINCT FROM calendar.currency_code
