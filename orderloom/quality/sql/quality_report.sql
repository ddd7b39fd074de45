WITH rules AS (
    SELECT 'order_lines' AS dataset,
           unnest([
               'event_id_unique', 'event_id_not_null', 'quantity_not_null', 'customer_id_not_null',
               'event_type_accepted', 'payment_status_accepted', 'currency_accepted', 'currency_valid',
               'product_exists', 'net_amount_range', 'email_pattern', 'order_date_not_future',
               'unit_price_not_negative', 'discount_capped'
           ]) AS rule
    UNION ALL
    SELECT 'product_master',
           unnest(['product_id_unique', 'product_id_not_null', 'list_price_covers_cost', 'margin_pct_range'])
    UNION ALL
    VALUES ('order_facts', 'row_count_min'), ('customer_dimension', 'avg_order_value_mean')
),
breaches AS (
    SELECT rule FROM order_line_quarantine
    UNION ALL
    SELECT rule FROM product_violations
    UNION ALL
    SELECT key_column || '_unique' FROM duplicate_keys
    UNION ALL
    SELECT 'row_count_min' FROM order_facts HAVING count(*) < 1000
    UNION ALL
    SELECT 'avg_order_value_mean' FROM customer_dimension HAVING avg(avg_order_value) NOT BETWEEN 0 AND 100000
)
SELECT dataset, rules.rule, count(breaches.rule) AS failures, if(failures = 0, 'pass', 'fail') AS status
FROM rules
LEFT JOIN breaches ON breaches.rule = rules.rule
GROUP BY dataset, rules.rule
