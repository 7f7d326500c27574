WITH raw AS (FROM daily_snapshots), $refined, $batch_checks
SELECT run_date, bool_and(success) AS batch_success FROM batch_checks GROUP BY run_date
