SELECT * FROM order_facts
