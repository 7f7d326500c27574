SELECT * EXCLUDE (run_date, location) FROM daily_snapshots
