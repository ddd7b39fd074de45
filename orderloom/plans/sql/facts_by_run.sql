-- The stored facts after three incremental runs, each with the number of the run that wrote it.
WITH after_first AS (SELECT *, 1 AS run FROM order_facts_with_margin_at_run_1),
second_batch AS (
    SELECT *, 2 AS run
    FROM order_facts_with_margin_at_run_2
    WHERE order_date > (SELECT ifnull(max(order_date), DATE '1900-01-01') FROM after_first)
),
after_second AS (
    SELECT * FROM after_first ANTI JOIN second_batch USING (order_line_key)
    UNION ALL
    SELECT * FROM second_batch
),
third_batch AS (
    SELECT *, 3 AS run
    FROM order_facts_with_margin
    WHERE order_date > (SELECT ifnull(max(order_date), DATE '1900-01-01') FROM after_second)
)
SELECT * FROM after_second ANTI JOIN third_batch USING (order_line_key)
UNION ALL
SELECT * FROM third_batch
