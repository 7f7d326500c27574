WITH raw AS (SELECT '20240131' AS run_date, * FROM incident_reports), $refined, $batch_checks
SELECT run_date AS run_id, TIMESTAMP '2024-01-31' AS run_time, 'daily_incidents' AS suite,
  * EXCLUDE (run_date)
FROM batch_checks
