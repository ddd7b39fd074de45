SELECT category,
       CASE WHEN discount_pct > 30 THEN 'high'
            WHEN discount_pct > 10 THEN 'medium'
            WHEN discount_pct > 0 THEN 'low'
            WHEN discount_pct <= 0 THEN 'none'
            ELSE 'unknown'
       END AS discount_band,
       count(*) AS line_count,
       ifnull(sum(quantity), 0)::BIGINT AS units,
       ifnull(sum(gross_amount), 0) AS gross_revenue,
       ifnull(sum(net_amount::VARCHAR::DECIMAL(38, 6)), 0)::DOUBLE AS net_revenue,
       sum(effective_margin_pct::VARCHAR::DECIMAL(38, 12))::VARCHAR::DOUBLE / count(effective_margin_pct)
           AS avg_effective_margin_pct
FROM order_facts_with_margin
WHERE payment_status = 'success'
GROUP BY ALL
