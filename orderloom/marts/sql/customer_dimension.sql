SELECT customer_id, customer_name, email, phone, customer_tier, city, country_code,
       country_config.* EXCLUDE (country_code),
       COLUMNS('^total_'), avg_order_value, customer_segment, days_since_last_order
FROM customer_summary
LEFT JOIN country_config USING (country_code)
