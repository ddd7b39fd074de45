SELECT _loaded_at,
       _source,
       doc ->> '$.event_id' AS event_id,
       doc ->> '$.event_type' AS event_type,
       doc ->> '$.occurred_at' AS occurred_at,
       doc ->> '$.customer.id' AS customer_id,
       doc ->> '$.customer.address.city' AS city,
       doc ->> '$.order.order_id' AS order_id,
       doc ->> '$.order.placed_at' AS placed_at,
       doc ->> '$.order.payment.status' AS payment_status,
       doc ->> '$.metadata.is_test_event' AS is_test_event,
       if(json_type(doc, '$.order.items') = 'ARRAY', json_array_length(doc, '$.order.items'), NULL)::INT
           AS item_count
FROM valid_orders
