SELECT event_id,
       first(order_id) AS order_id,
       first(order_total) AS order_total,
       count(*) AS line_count,
       round(sum(net), 2) AS lines_total,
       first(order_total) - lines_total AS difference,
       CASE WHEN first(order_total) IS NULL OR count(net) < count(*) THEN 'unknown'
            WHEN abs(difference) <= 0.01 THEN 'match'
            WHEN difference > 0 THEN 'over'
            ELSE 'under'
       END AS status
FROM placed_lines
GROUP BY event_id
