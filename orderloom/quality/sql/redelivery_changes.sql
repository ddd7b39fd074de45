SELECT event_id,
       count(*) AS deliveries,
       count(DISTINCT data) AS distinct_payloads,
       min(_loaded_at) AS first_loaded_at,
       max(_loaded_at) AS last_loaded_at,
       first(payment_status ORDER BY _loaded_at, data) AS first_status,
       last(payment_status ORDER BY _loaded_at, data) AS last_status,
       first(item_count ORDER BY _loaded_at, data) AS first_item_count,
       last(item_count ORDER BY _loaded_at, data) AS last_item_count
FROM cleaned_deliveries
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING deliveries > 1
