WITH raw AS (FROM daily_snapshots), $refined, $batch_checks,
new_runs AS (
  SELECT run_date || '-000000-daily' AS run_id, 'daily_incidents' AS suite, success, unexpected_count
  FROM batch_checks
),
history AS (
  FROM new_runs
  UNION ALL
  SELECT run_id, suite, success, unexpected_count
  FROM validation_history ANTI JOIN new_runs USING (run_id, suite)
)
SELECT run_id, suite, count(*) AS stored_rows, count(*) FILTER (success IS NOT TRUE) AS not_passed,
  coalesce(sum(unexpected_count), 0)::BIGINT AS unexpected_total
FROM history GROUP BY run_id, suite
