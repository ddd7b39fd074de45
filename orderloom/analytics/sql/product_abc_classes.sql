WITH products AS (
    SELECT product_id, sum(net) AS revenue
    FROM paid_lines
    WHERE product_id IS NOT NULL
    GROUP BY ALL
    HAVING revenue > 0
),
ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(revenue) OVER best_first AS through,
           sum(revenue) OVER () AS overall
    FROM products
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id,
       revenue::DOUBLE AS net_revenue,
       place AS revenue_position,
       through::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN (through - revenue) * 5 < overall * 4 THEN 'A'
            WHEN (through - revenue) * 20 < overall * 19 THEN 'B'
            ELSE 'C'
       END AS abc_class
FROM ranked
