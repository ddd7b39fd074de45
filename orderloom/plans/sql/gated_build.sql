WITH gates AS (
    SELECT *,
           bool_or(failed_rules > 0 AND dataset IN ('order_lines', 'product_master')) OVER () AS staging_fails,
           bool_or(failed_rules > 0 AND dataset = 'order_facts') OVER () AS facts_fail,
           CASE WHEN dataset IN ('order_facts', 'customer_dimension') THEN staging_fails
                WHEN dataset IN ('monthly_revenue', 'channel_performance', 'product_performance', 'category_pivot')
                    THEN staging_fails OR facts_fail
           END AS is_skipped
    FROM full_build
)
SELECT dataset,
       CASE WHEN is_skipped THEN 'skipped' WHEN failed_rules > 0 THEN 'failed' ELSE 'passed' END AS status,
       if(is_skipped, NULL, row_count) AS row_count,
       if(is_skipped, NULL, failed_rules) AS failed_rules
FROM gates
