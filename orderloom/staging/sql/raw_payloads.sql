SELECT * EXCLUDE (_loaded_at, _source) FROM raw_orders
