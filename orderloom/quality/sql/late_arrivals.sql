WITH assigned AS (
    SELECT run_at, order_date FROM placed_lines ASOF JOIN production_runs ON _loaded_at < run_at
),
marks AS (
    SELECT run_at,
           ifnull((SELECT max(order_date) FROM assigned WHERE assigned.run_at < runs.run_at), DATE '1900-01-01')
               AS mark_date
    FROM production_runs AS runs
)
SELECT marks.*,
       count(*) FILTER (order_date > mark_date) AS newer_lines,
       count(*) FILTER (order_date = mark_date) AS same_day_lines,
       count(*) FILTER (order_date < mark_date) AS older_lines,
       count(assigned.run_at) FILTER (order_date IS NULL) AS undated_lines
FROM marks
LEFT JOIN assigned ON assigned.run_at = marks.run_at
GROUP BY ALL
