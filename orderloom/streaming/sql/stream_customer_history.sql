WITH recorded AS (
    SELECT *
    FROM customer_states
    QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY customer_id, date_trunc('quarter', _loaded_at))
)
SELECT *,
       md5(customer_id || '|' || _loaded_at) AS scd_id,
       _loaded_at AS updated_at,
       _loaded_at AS valid_from,
       lead(_loaded_at) OVER (PARTITION BY customer_id ORDER BY _loaded_at) AS valid_to
FROM recorded
