SELECT if(past.customer_id IS NULL, '(no record)', past.customer_tier) AS tier_then,
       if(present.customer_id IS NULL, '(no record)', present.customer_tier) AS tier_now,
       count(*) AS line_count,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT lines.customer_id) AS customers,
       ifnull(sum(net), 0)::DOUBLE AS net_revenue
FROM paid_lines AS lines
LEFT JOIN customer_history_backfill AS past
    ON past.customer_id = lines.customer_id
    AND past.valid_from <= occurred_at AND occurred_at < ifnull(past.valid_to, 'infinity')
LEFT JOIN customer_history_backfill AS present
    ON present.customer_id = lines.customer_id AND present.valid_to IS NULL
GROUP BY ALL
