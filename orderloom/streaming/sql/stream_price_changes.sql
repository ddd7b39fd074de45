SELECT product_id,
       _loaded_at AS changed_at,
       lag(list_price) OVER in_order AS old_list_price,
       list_price,
       lag(is_offered) OVER in_order AS was_available,
       is_offered AS is_available
FROM product_readings
WINDOW in_order AS (PARTITION BY product_id ORDER BY _loaded_at)
QUALIFY was_available IS NOT NULL AND (was_available <> is_offered OR old_list_price IS DISTINCT FROM list_price)
