WITH changes AS (
    SELECT newer.*
    FROM customer_history_backfill AS newer
    ANTI JOIN customer_history_backfill AS older
        ON older.customer_id = newer.customer_id AND older.valid_to = newer.valid_from
        AND older.customer_tier IS NOT DISTINCT FROM newer.customer_tier
        AND older.city IS NOT DISTINCT FROM newer.city
)
SELECT * EXCLUDE (_loaded_at, valid_to),
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to
FROM changes
