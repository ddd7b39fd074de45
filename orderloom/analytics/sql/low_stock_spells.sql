WITH marked AS (
    SELECT *,
           count(*) FILTER (qty_on_hand > reorder_level) OVER in_order AS recoveries,
           lead(_loaded_at) OVER in_order AS next_at
    FROM product_readings
    WHERE qty_on_hand IS NOT NULL AND reorder_level IS NOT NULL
    WINDOW in_order AS (PARTITION BY product_id ORDER BY _loaded_at)
)
SELECT product_id,
       min(_loaded_at) AS started_at,
       last(next_at ORDER BY _loaded_at) AS ended_at,
       count(*) AS readings,
       min(qty_on_hand) AS min_qty_on_hand
FROM marked
WHERE qty_on_hand <= reorder_level
GROUP BY product_id, recoveries
