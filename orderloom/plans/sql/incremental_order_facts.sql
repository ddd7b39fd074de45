SELECT * EXCLUDE (effective_margin_pct, run) FROM facts_by_run
