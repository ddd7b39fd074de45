SELECT date_trunc('month', newer.valid_from)::DATE AS change_month,
       older.customer_tier AS from_tier,
       newer.customer_tier AS to_tier,
       count(*) AS transitions,
       count(DISTINCT newer.customer_id) AS customers
FROM customer_history_backfill AS older
JOIN customer_history_backfill AS newer
    ON newer.customer_id = older.customer_id AND newer.valid_from = older.valid_to
WHERE older.customer_tier IS DISTINCT FROM newer.customer_tier
GROUP BY ALL
