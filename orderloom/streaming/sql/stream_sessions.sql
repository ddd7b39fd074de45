WITH activities AS (
    SELECT DISTINCT customer_id, event_id, occurred_at
    FROM cleaned_deliveries
    WHERE NOT is_test AND customer_id IS NOT NULL AND event_id IS NOT NULL AND occurred_at IS NOT NULL
),
pauses AS (
    SELECT *,
           occurred_at > lag(occurred_at) OVER (PARTITION BY customer_id ORDER BY occurred_at)
               + INTERVAL 30 MINUTE AS after_pause
    FROM activities
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY occurred_at) AS session
    FROM pauses
)
SELECT customer_id, min(occurred_at) AS started_at, max(occurred_at) AS ended_at, count(*) AS event_count
FROM numbered
GROUP BY customer_id, session
