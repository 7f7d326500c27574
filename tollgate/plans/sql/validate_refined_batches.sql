WITH raw AS (FROM daily_snapshots), $refined, $batch_checks
SELECT * EXCLUDE (expected, observed),
  bool_and(success) OVER (PARTITION BY run_date) AS batch_success
FROM batch_checks
