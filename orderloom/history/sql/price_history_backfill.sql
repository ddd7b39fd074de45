WITH seen AS (
    SELECT product_id, list_price, is_offered AS is_available, run_at
    FROM product_readings
    ASOF JOIN production_runs ON _loaded_at < run_at
    QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY product_id, run_at)
),
changes AS (
    SELECT *
    FROM seen
    QUALIFY lag((list_price, is_available)) OVER (PARTITION BY product_id ORDER BY run_at)
        IS DISTINCT FROM (list_price, is_available)
)
SELECT * EXCLUDE (run_at),
       md5(product_id || '|' || run_at) AS scd_id,
       run_at AS updated_at,
       run_at AS valid_from,
       lead(run_at) OVER (PARTITION BY product_id ORDER BY run_at) AS valid_to
FROM changes
