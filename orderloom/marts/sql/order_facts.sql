SELECT * EXCLUDE (effective_margin_pct) FROM order_facts_with_margin
