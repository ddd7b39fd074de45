SELECT event_id, order_id, lines.product_id, occurred_at, unit_price,
       valid_from, list_price, is_available, unit_price - list_price AS price_gap
FROM placed_lines AS lines
LEFT JOIN price_history_backfill AS versions
    ON versions.product_id = lines.product_id
    AND valid_from <= occurred_at AND occurred_at < ifnull(valid_to, 'infinity')
