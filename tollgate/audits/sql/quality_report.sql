WITH checks AS (
  SELECT run_id, suite, concat_ws(':', expectation, column_name) AS label,
    min(run_time) AS run_time, bool_and(success IS TRUE) AS ok
  FROM validation_history GROUP BY run_id, suite, expectation, column_name
)
SELECT run_id, suite, min(run_time)::TIMESTAMP AS run_time, count(*) AS evaluated,
  count(*) FILTER (ok) AS passed, evaluated - passed AS failed,
  100.0 * passed / evaluated AS success_percent, failed = 0 AS success,
  coalesce(string_agg(label, ',' ORDER BY label) FILTER (NOT ok), '') AS failed_checks
FROM checks GROUP BY run_id, suite
