SELECT _loaded_at, event_id, event_type, occurred_at,
       customer_id, customer_name, email, phone, customer_tier, city, country_code,
       order_id, channel, order_date, currency_code, order_total,
       product_id, quantity, unit_price, discount_pct, payment_method, payment_status,
       (quantity::DECIMAL(20, 0) * unit_price)::DECIMAL(33, 2) AS gross_amount,
       gross_amount::VARCHAR::DOUBLE * (1 - ifnull(discount_pct, 0) / 100) AS net_amount
FROM delivered_items
