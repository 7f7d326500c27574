WITH $responses,
dates AS (
  SELECT run_date, bool_and(records IS NOT NULL) AS is_complete
  FROM responses WHERE age = 1 GROUP BY run_date
),
raw AS (
  SELECT run_date, $record_fields
  FROM (SELECT run_date, unnest(records) AS record FROM responses WHERE age = 1)
  WHERE run_date IN (SELECT run_date FROM dates WHERE is_complete)
),
$refined, $conformed, $batch_outcomes
SELECT run_date,
  CASE WHEN is_complete THEN coalesce(outcome, 'rejected') ELSE 'extract_failed' END AS outcome,
  CASE WHEN is_complete THEN coalesce(extracted_rows, 0) END AS extracted_rows,
  failed_checks,
  coalesce(
    arg_max(b.extracted_rows, run_date) FILTER (b.outcome = 'loaded') OVER (ORDER BY run_date),
    (SELECT count(*) FROM warehouse_incidents)) AS table_rows
FROM dates LEFT JOIN batch_outcomes b USING (run_date)
