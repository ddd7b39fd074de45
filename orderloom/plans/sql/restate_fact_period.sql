SELECT *
FROM incremental_order_facts
WHERE order_date IS NULL OR order_date NOT BETWEEN DATE '2025-03-01' AND DATE '2025-04-30'
UNION ALL
SELECT * FROM order_facts WHERE order_date BETWEEN DATE '2025-03-01' AND DATE '2025-04-30'
