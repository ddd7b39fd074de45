WITH fates AS (
    SELECT _loaded_at,
           CASE WHEN row_number() OVER (PARTITION BY event_id ORDER BY _loaded_at DESC, data DESC) > 1
                    THEN 'superseded'
                WHEN is_test IS NULL THEN 'no_test_flag'
                WHEN is_test THEN 'test'
                WHEN item_count = 0 THEN 'no_items'
                WHEN event_type IS DISTINCT FROM 'order_placed' THEN 'other_type'
                ELSE 'in_facts'
           END AS fate,
           item_count
    FROM cleaned_deliveries
    UNION ALL
    SELECT _loaded_at, 'invalid', 0 FROM rejected_payloads WHERE source_table = 'raw_orders'
)
SELECT _loaded_at::DATE AS load_date,
       fate,
       count(*) AS raw_rows,
       sum(if(fate IN ('other_type', 'in_facts'), item_count, 0))::BIGINT AS line_count
FROM fates
GROUP BY ALL
