SELECT order_id,
       min(occurred_at) FILTER (event_type = 'checkout') AS checkout_at,
       min(occurred_at) FILTER (event_type = 'order_placed') AS placed_at,
       min(occurred_at) FILTER (event_type = 'order_placed' AND payment_status = 'success') AS paid_at,
       min(occurred_at) FILTER (event_type = 'order_cancelled') AS cancelled_at,
       count(*) FILTER (event_type = 'order_placed') AS placements,
       date_diff('second', placed_at, paid_at) AS seconds_to_paid,
       CASE WHEN bool_or(event_type = 'order_cancelled') THEN 'cancelled'
            WHEN bool_or(event_type = 'order_placed' AND payment_status = 'success') THEN 'paid'
            WHEN placements > 0 THEN 'placed'
            WHEN bool_or(event_type = 'checkout') THEN 'checkout'
            ELSE 'other'
       END AS state
FROM current_events
WHERE order_id IS NOT NULL
GROUP BY order_id
