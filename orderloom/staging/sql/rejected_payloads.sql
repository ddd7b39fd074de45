SELECT *
FROM (
    SELECT *,
           CASE WHEN data IS NULL OR regexp_full_match(data, '[ \t\r\n]*') THEN 'empty'
                WHEN NOT json_valid(data) THEN 'malformed'
                WHEN json_type(data) <> 'OBJECT' THEN 'not_object'
           END AS reason
    FROM (
        SELECT 'raw_orders' AS source_table, _loaded_at, data FROM raw_orders
        UNION ALL
        SELECT 'raw_products', _loaded_at, data FROM raw_products
    )
)
WHERE reason IS NOT NULL
