WITH keyed AS (
    SELECT *,
           [ifnull(part, '_dbt_utils_surrogate_key_null_') FOR part IN [order_id, product_id]] AS key_parts
    FROM enriched_orders
    LEFT JOIN channel_mapping ON channel_code = channel
)
SELECT md5(array_to_string(key_parts, '-')) AS order_line_key,
       event_id, order_id, customer_id, product_id, order_date,
       channel, channel_label, channel_group, is_digital,
       currency_code, payment_method, payment_status,
       quantity, unit_price, discount_pct, gross_amount, net_amount,
       customer_name, email, phone, customer_tier, city, country_code,
       product_name, category, sub_category, brand, margin_pct, is_low_stock,
       margin_pct * (1 - ifnull(discount_pct, 0) / 100) AS effective_margin_pct,
       qty_on_hand, reorder_level, warehouse_code
FROM keyed
