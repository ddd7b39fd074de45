SELECT DISTINCT started_at AS run_at FROM run_log WHERE target_name = 'prod'
