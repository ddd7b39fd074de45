WITH recorded AS (
    SELECT customer_states.*
    FROM customer_states
    ASOF JOIN production_runs ON _loaded_at < run_at
    QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY customer_id, run_at)
)
SELECT *,
       md5(customer_id || '|' || _loaded_at) AS scd_id,
       _loaded_at AS updated_at,
       _loaded_at AS valid_from,
       lead(_loaded_at) OVER (PARTITION BY customer_id ORDER BY _loaded_at) AS valid_to
FROM recorded
