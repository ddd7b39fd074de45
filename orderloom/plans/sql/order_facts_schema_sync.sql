SELECT * EXCLUDE (phone, run) REPLACE (
           quantity::DECIMAL(20, 0) AS quantity,
           if(run > 1, effective_margin_pct, NULL) AS effective_margin_pct
       )
FROM facts_by_run
