WITH pairs AS (
  SELECT run_date, lag(run_date) OVER w AS previous_date,
    count(*) AS row_count, lag(count(*)) OVER w AS previous_count
  FROM daily_snapshots GROUP BY run_date WINDOW w AS (ORDER BY run_date)
  QUALIFY previous_date IS NOT NULL
),
weighted AS (
  SELECT p.run_date, s.* EXCLUDE (run_date),
    CASE s.run_date WHEN p.run_date THEN previous_count ELSE -row_count END AS weight
  FROM pairs p JOIN daily_snapshots s ON s.run_date IN (p.run_date, p.previous_date)
),
shifts AS (
  SELECT run_date, sum(abs(moved)) AS moved
  FROM (SELECT run_date, sum(weight) AS moved FROM weighted GROUP BY run_date, lower(issue_reported))
  GROUP BY run_date
),
rises AS (
  SELECT run_date, field, coalesce(sum(weight) FILTER (value IS NULL), 0) AS rise
  FROM weighted UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (run_date, weight))))
  GROUP BY run_date, field
  QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY rise DESC, field) = 1
)
SELECT run_date, previous_date, row_count, row_count / previous_count AS row_ratio,
  moved / (2 * row_count * previous_count) AS issue_shift, field AS worst_field,
  rise / (row_count * previous_count) AS null_rise
FROM pairs JOIN shifts USING (run_date) JOIN rises USING (run_date)
