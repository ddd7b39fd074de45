WITH checked AS (
    SELECT unnest([
               if(event_id IS NULL, 'event_id_not_null', NULL),
               if(quantity IS NULL, 'quantity_not_null', NULL),
               if(customer_id IS NULL, 'customer_id_not_null', NULL),
               if(event_type NOT IN ('order_placed', 'order_cancelled', 'add_to_cart', 'checkout', 'page_view'),
                  'event_type_accepted', NULL),
               if(payment_status NOT IN ('success', 'failed', 'pending'), 'payment_status_accepted', NULL),
               if(currency_code NOT IN ('INR', 'USD', 'GBP', 'AED', 'EUR'), 'currency_accepted', NULL),
               if(currency_code NOT IN ('INR', 'USD', 'GBP', 'AED', 'EUR'), 'currency_valid', NULL),
               if(lines.product_id IS NOT NULL AND known.product_id IS NULL, 'product_exists', NULL),
               if(net_amount NOT BETWEEN 0 AND 1000000, 'net_amount_range', NULL),
               if(NOT regexp_full_match(email, '[a-z0-9._%+-]+@[a-z0-9.-]+[.][a-z]{2,}'), 'email_pattern', NULL),
               if(order_date > DATE '2025-07-01', 'order_date_not_future', NULL),
               if(unit_price < 0, 'unit_price_not_negative', NULL),
               if(discount_pct > 60, 'discount_capped', NULL)
           ]) AS rule,
           lines.*
    FROM order_lines AS lines
    LEFT JOIN product_master AS known ON known.product_id = lines.product_id
)
SELECT * FROM checked WHERE rule IS NOT NULL
