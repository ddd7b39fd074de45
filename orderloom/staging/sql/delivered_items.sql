-- The items of each event's newest delivery.
SELECT * EXCLUDE (delivery, is_kept) FROM all_delivered_items WHERE is_kept
