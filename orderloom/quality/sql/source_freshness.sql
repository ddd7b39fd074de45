SELECT checked_at,
       (SELECT max(_loaded_at) FROM raw_orders) AS max_loaded_at,
       (SELECT date_diff('microsecond', max(_loaded_at), checked_at) / 3.6e9 FROM raw_orders) AS age_hours,
       (
           SELECT CASE WHEN max(_loaded_at) >= checked_at - INTERVAL 12 HOUR THEN 'pass'
                       WHEN max(_loaded_at) >= checked_at - INTERVAL 24 HOUR THEN 'warn'
                       ELSE 'error'
                  END
           FROM raw_orders
       ) AS status
FROM unnest(['2025-07-01 06:00', '2025-07-01 18:00', '2025-07-02 06:00']::TIMESTAMP[]) AS checks(checked_at)
