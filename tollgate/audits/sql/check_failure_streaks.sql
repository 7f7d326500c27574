WITH runs AS (
  SELECT suite, expectation, column_name, run_id, min(run_time)::TIMESTAMP AS run_time,
    bool_or(success IS NOT TRUE) AS fails
  FROM validation_history GROUP BY ALL
),
placed AS (
  SELECT *, lead(run_time) OVER w AS next_time, row_number() OVER w AS place,
    place - row_number() OVER (
      PARTITION BY suite, expectation, column_name, fails ORDER BY run_time, run_id) AS streak
  FROM runs WINDOW w AS (PARTITION BY suite, expectation, column_name ORDER BY run_time, run_id)
)
SELECT suite, expectation, column_name, arg_min(run_id, place) AS first_run_id,
  min(run_time) AS started_at, max(run_time) AS last_failed_at, count(*) AS failed_runs,
  arg_max_null(next_time, place) AS recovered_at
FROM placed WHERE fails GROUP BY suite, expectation, column_name, streak
