WITH events AS (
    SELECT DISTINCT order_id, event_type, occurred_at
    FROM cleaned_deliveries
    WHERE NOT is_test AND order_id IS NOT NULL AND occurred_at IS NOT NULL
)
SELECT checkouts.order_id,
       checkouts.occurred_at AS checkout_at,
       min(placements.occurred_at) AS placed_at,
       if(placed_at IS NULL, 'abandoned', 'placed') AS outcome
FROM events AS checkouts
LEFT JOIN events AS placements
    ON placements.order_id = checkouts.order_id AND placements.event_type = 'order_placed'
    AND placements.occurred_at BETWEEN checkouts.occurred_at AND checkouts.occurred_at + INTERVAL 1 HOUR
WHERE checkouts.event_type = 'checkout'
GROUP BY 1, 2
