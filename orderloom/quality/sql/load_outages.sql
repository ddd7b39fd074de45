SELECT _source,
       lag(_loaded_at) OVER (PARTITION BY _source ORDER BY _loaded_at) AS silent_since,
       _loaded_at AS resumed_at,
       date_diff('microsecond', silent_since, resumed_at) / 3.6e9 AS silent_hours
FROM raw_orders
QUALIFY silent_hours > 12
