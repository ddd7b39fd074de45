WITH loads AS (SELECT DISTINCT _source, _loaded_at FROM raw_orders),
checks AS (SELECT run_id, _source, started_at FROM run_log, (SELECT DISTINCT _source FROM loads))
SELECT checks.*,
       _loaded_at AS max_loaded_at,
       date_diff('microsecond', _loaded_at, started_at) / 3.6e9 AS age_hours,
       CASE WHEN age_hours <= 12 THEN 'pass' WHEN age_hours <= 24 THEN 'warn' ELSE 'error' END AS status
FROM checks
ASOF LEFT JOIN loads ON loads._source IS NOT DISTINCT FROM checks._source AND started_at > _loaded_at
