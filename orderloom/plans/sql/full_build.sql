WITH datasets(dataset, row_count) AS (
    SELECT 'channel_mapping', count(*) FROM channel_mapping
    UNION ALL SELECT 'country_config', count(*) FROM country_config
    UNION ALL SELECT 'order_lines', count(*) FROM order_lines
    UNION ALL SELECT 'product_master', count(*) FROM product_master
    UNION ALL SELECT 'order_facts', count(*) FROM order_facts
    UNION ALL SELECT 'customer_dimension', count(*) FROM customer_dimension
    UNION ALL SELECT 'raw_payloads', count(*) FROM raw_payloads
    UNION ALL SELECT 'monthly_revenue', count(*) FROM monthly_revenue
    UNION ALL SELECT 'channel_performance', count(*) FROM channel_performance
    UNION ALL SELECT 'product_performance', count(*) FROM product_performance
    UNION ALL SELECT 'category_pivot', count(*) FROM category_pivot
    UNION ALL SELECT 'customer_tier_history', count(DISTINCT customer_id) FROM customer_states
    UNION ALL SELECT 'product_price_history', count(product_id) FROM product_master
)
SELECT dataset,
       if(dataset = 'product_master', 'view', 'table') AS kind,
       row_count,
       (count(*) FILTER (status = 'fail'))::INT AS failed_rules
FROM datasets
LEFT JOIN quality_report USING (dataset)
GROUP BY dataset, row_count
