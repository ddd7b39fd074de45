SELECT event_id, product_id, order_date, quantity, unit_price,
       md5(concat(event_id, '|', product_id, '|', order_date, '|', quantity, '|', unit_price)) AS row_key
FROM order_lines
