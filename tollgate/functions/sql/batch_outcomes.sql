-- Common table expressions on raw and conformed: how each landed run date ends.
raw_batches AS (
  SELECT run_date, count(*) AS extracted_rows,
    least(count(traffic_report_id), count(published_date), count(issue_reported), count(latitude),
          count(longitude), count(address), count(traffic_report_status),
          count(traffic_report_status_date_time)) = 0 AS is_rejected,
    bool_or(traffic_report_id IS NULL)::INTEGER + bool_or(address IS NULL)::INTEGER AS failures
  FROM raw GROUP BY run_date
),
batch_outcomes AS (
  SELECT run_date,
    CASE WHEN is_rejected THEN 'rejected'
         WHEN failures > 0 THEN 'gate_failed'
         WHEN run_date IN (SELECT run_date FROM conformed WHERE null_columns <> '')
           THEN 'load_failed'
         ELSE 'loaded' END AS outcome,
    extracted_rows,
    CASE WHEN NOT is_rejected THEN failures END AS failed_checks
  FROM raw_batches
)
