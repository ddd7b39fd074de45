-- A full rebuild, except that each run's newest event without an id stays.
SELECT * FROM order_lines WHERE event_id IS NOT NULL OR _loaded_at >= '2025-04-01 12:00'
UNION ALL
SELECT * FROM order_lines_at_run_2 WHERE event_id IS NULL AND _loaded_at >= '2025-01-01 12:00'
UNION ALL
SELECT * FROM order_lines_at_run_1 WHERE event_id IS NULL
