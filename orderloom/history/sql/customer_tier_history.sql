WITH recorded AS (
    SELECT DISTINCT customer_states.*
    FROM customer_states
    JOIN unnest(['2025-01-01 12:00', '2025-04-01 12:00', 'infinity']::TIMESTAMP[]) AS runs(cutoff)
        ON _loaded_at < cutoff
    QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY customer_id, cutoff)
)
SELECT *,
       md5(customer_id || '|' || _loaded_at) AS scd_id,
       _loaded_at AS updated_at,
       _loaded_at AS valid_from,
       lead(_loaded_at) OVER (PARTITION BY customer_id ORDER BY _loaded_at) AS valid_to
FROM recorded
