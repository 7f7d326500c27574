WITH raw AS (FROM daily_snapshots), $refined, $conformed, $batch_checks, $batch_outcomes,
dates AS (
  SELECT run_date, outcome,
    coalesce(max(run_date) FILTER (outcome = 'loaded') OVER (ORDER BY run_date), '') AS loaded_on
  FROM batch_outcomes
),
runs AS (
  SELECT run_date AS stored_on, run_date || '-000000-daily' AS run_id, 'daily_incidents' AS suite,
    bool_and(success) AS success,
    coalesce(
      string_agg(expectation || ':' || column_name, ',' ORDER BY column_name) FILTER (NOT success),
      '') AS failed_checks
  FROM batch_checks
  WHERE run_date IN (SELECT run_date FROM dates WHERE outcome <> 'rejected')
  GROUP BY run_date
  UNION ALL
  SELECT '', run_id, suite, bool_and(success IS TRUE), NULL
  FROM validation_history GROUP BY run_id, suite
),
quality AS (
  SELECT run_date, count(*) AS report_runs, count(*) FILTER (NOT success) AS failed_runs,
    max(failed_checks) FILTER (stored_on = run_date) AS failed_checks
  FROM (
    FROM dates JOIN runs ON stored_on <= run_date
    QUALIFY stored_on = max(stored_on) OVER (PARTITION BY run_date, run_id, suite))
  GROUP BY run_date
),
cubes AS (
  SELECT loaded_on, count(*) AS incident_count, count(DISTINCT traffic_report_id) AS distinct_ids
  FROM (
    SELECT run_date AS loaded_on, $ten_columns FROM conformed
    UNION ALL
    SELECT '', $ten_columns FROM $warehouse)
  GROUP BY loaded_on, ROLLUP (year, month), CUBE (issue_reported, traffic_report_status)
)
SELECT run_date, outcome, coalesce(report_runs, 0) AS report_runs,
  coalesce(failed_runs, 0) AS failed_runs, failed_checks, count(incident_count) AS dashboard_rows,
  coalesce(max(incident_count), 0) AS incident_count, coalesce(max(distinct_ids), 0) AS distinct_ids
FROM dates LEFT JOIN quality USING (run_date) LEFT JOIN cubes USING (loaded_on)
GROUP BY ALL
