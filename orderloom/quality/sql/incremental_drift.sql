WITH stored AS (
    SELECT order_line_key,
           list_sort(list((event_id, order_date, channel, payment_status, quantity, unit_price, discount_pct)))
               AS bag
    FROM incremental_order_facts
    GROUP BY ALL
),
rebuilt AS (
    SELECT order_line_key,
           list_sort(list((event_id, order_date, channel, payment_status, quantity, unit_price, discount_pct)))
               AS bag
    FROM order_facts
    GROUP BY ALL
)
SELECT order_line_key,
       CASE WHEN stored.bag IS NULL THEN 'missing' WHEN rebuilt.bag IS NULL THEN 'stale' ELSE 'changed' END
           AS drift,
       ifnull(len(stored.bag), 0) AS stored_rows,
       ifnull(len(rebuilt.bag), 0) AS rebuilt_rows
FROM stored
FULL JOIN rebuilt USING (order_line_key)
WHERE stored.bag IS DISTINCT FROM rebuilt.bag
