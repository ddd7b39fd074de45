WITH expired AS (
    SELECT customer_id, true AS is_expired
    FROM customer_states
    GROUP BY customer_id
    HAVING max(_loaded_at) < TIMESTAMP '2024-07-01'
),
held(dataset, customer_id, detail) AS (
    SELECT 'order_lines', customer_id, coalesce(customer_name, email, phone, city) FROM order_lines
    UNION ALL
    SELECT 'order_facts', customer_id, coalesce(customer_name, email, phone, city) FROM order_facts
    UNION ALL
    SELECT 'customer_dimension', customer_id, coalesce(customer_name, email, phone, city)
    FROM customer_dimension
    UNION ALL
    SELECT 'customer_tier_history', customer_id, arg_max_null(city, _loaded_at)
    FROM customer_states
    GROUP BY customer_id
),
datasets AS (
    SELECT unnest(['order_lines', 'order_facts', 'customer_dimension', 'customer_tier_history'])
        AS dataset
)
SELECT datasets.dataset,
       count(DISTINCT customer_id) FILTER (is_expired) AS expired_customers,
       count(is_expired) AS affected_rows,
       count(held.dataset) AS row_count,
       count(detail) FILTER (is_expired IS NULL) AS personal_rows
FROM datasets
LEFT JOIN held ON held.dataset = datasets.dataset
LEFT JOIN expired USING (customer_id)
GROUP BY datasets.dataset
UNION ALL
SELECT 'raw_payloads',
       count(DISTINCT customer_id),
       count(*),
       (SELECT count(*) FROM raw_orders) - count(*),
       NULL
FROM cleaned_deliveries
JOIN expired USING (customer_id)
