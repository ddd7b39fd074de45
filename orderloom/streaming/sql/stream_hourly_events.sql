SELECT date_trunc('hour', occurred_at) AS hour_start, event_type, channel,
       count(DISTINCT event_id) AS event_count
FROM cleaned_deliveries
WHERE NOT is_test AND event_id IS NOT NULL AND occurred_at IS NOT NULL
GROUP BY ALL
