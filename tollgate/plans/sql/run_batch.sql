WITH raw AS (FROM daily_snapshots), $refined, $conformed, $batch_outcomes
SELECT *,
  coalesce(
    arg_max(extracted_rows, run_date) FILTER (outcome = 'loaded') OVER (ORDER BY run_date), 0)
    AS table_rows
FROM batch_outcomes
