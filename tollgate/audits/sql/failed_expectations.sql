SELECT DISTINCT run_id, run_time::TIMESTAMP AS run_time, suite, expectation, column_name,
  CASE WHEN success IS NULL THEN 'errored' ELSE 'failed' END AS verdict,
  expected, observed, element_count, unexpected_count, unexpected_percent
FROM validation_history WHERE success IS NOT TRUE
