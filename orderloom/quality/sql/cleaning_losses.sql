-- The outer joins keep the columns of an empty dataset in the result.
WITH observed AS (
    SELECT 'order_lines' AS dataset,
           _loaded_at,
           unnest(['occurred_at', 'order_date', 'order_total', 'quantity', 'unit_price', 'discount_pct'])
               AS column_name,
           unnest((doc ->> ['$.occurred_at', '$.order.placed_at', '$.order.total_amount'])
                  || [item ->> '$.qty', item ->> '$.unit_price', item ->> '$.discount_pct']) AS leaf,
           unnest([occurred_at IS NULL, order_date IS NULL, order_total IS NULL,
                   quantity IS NULL, unit_price IS NULL, discount_pct IS NULL]) AS ends_null
    FROM (SELECT 1) LEFT JOIN delivered_items ON true
    UNION ALL
    SELECT 'product_master',
           _loaded_at,
           unnest(['weight_kg', 'warranty_years', 'cost_price', 'list_price', 'qty_on_hand', 'reorder_level']),
           unnest(doc ->> ['$.specs.weight_kg', '$.specs.warranty_yr', '$.pricing.cost_price',
                           '$.pricing.list_price', '$.stock.qty_on_hand', '$.stock.reorder_lvl']),
           unnest([weight_kg IS NULL, warranty_years IS NULL, cost_price IS NULL,
                   list_price IS NULL, qty_on_hand IS NULL, reorder_level IS NULL])
    FROM (SELECT 1) LEFT JOIN kept_records ON true
)
SELECT dataset,
       column_name,
       count(_loaded_at) FILTER (leaf IS NULL) AS missing_rows,
       count(_loaded_at) FILTER (leaf IS NOT NULL AND ends_null) AS lost_rows,
       count(_loaded_at) FILTER (NOT ends_null) AS kept_rows
FROM observed
GROUP BY ALL
