SELECT * EXCLUDE (is_test, stated_tier, _source, data, doc) FROM kept_deliveries WHERE NOT is_test
