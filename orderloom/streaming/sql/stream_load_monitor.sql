WITH landed AS (
    SELECT _loaded_at, _source, true AS is_valid, is_test, occurred_at FROM cleaned_deliveries
    UNION ALL
    SELECT _loaded_at, _source, false, NULL, NULL
    FROM (SELECT _loaded_at, _source FROM raw_orders EXCEPT ALL SELECT _loaded_at, _source FROM valid_orders)
)
SELECT time_bucket(INTERVAL 12 HOUR, _loaded_at) - to_hours(hours_back) AS window_start,
       _source,
       count(*) AS raw_rows,
       count(*) FILTER (NOT is_valid) AS invalid_rows,
       count(*) FILTER (is_test) AS test_rows,
       count(*) FILTER (_loaded_at > occurred_at + INTERVAL 24 HOUR) AS late_rows
FROM (SELECT *, unnest([0, 12]) AS hours_back FROM landed)
GROUP BY ALL
