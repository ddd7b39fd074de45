WITH payloads AS (
    SELECT *, row_number() OVER () AS row_id
    FROM (
        SELECT 'raw_orders' AS source_table, _loaded_at, doc FROM valid_orders
        UNION ALL
        SELECT 'raw_products', _loaded_at, doc FROM valid_products
    )
)
SELECT source_table,
       replace(regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS path,
       CASE WHEN node.type = 'VARCHAR' THEN 'string'
            WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(node.type)
       END AS json_type,
       count(DISTINCT row_id) AS raw_rows,
       min(_loaded_at) AS first_loaded_at,
       max(_loaded_at) AS last_loaded_at
FROM payloads, json_tree(doc) AS node
WHERE node.fullkey <> '$'
GROUP BY ALL
