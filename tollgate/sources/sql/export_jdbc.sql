SELECT * REPLACE (run_time::TIMESTAMP AS run_time) FROM validation_history
