SELECT column_name, bad_value, count(*) AS line_count,
       min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at
FROM order_line_quarantine,
     (VALUES ('event_type_accepted', 'event_type', event_type),
             ('payment_status_accepted', 'payment_status', payment_status),
             ('currency_accepted', 'currency_code', currency_code)) AS checks(checked_by, column_name, bad_value)
WHERE rule = checked_by
GROUP BY ALL
