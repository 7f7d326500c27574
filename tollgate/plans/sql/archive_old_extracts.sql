WITH calendar AS (
  SELECT run_date, row_number() OVER (ORDER BY run_date) AS date_no
  FROM daily_snapshots GROUP BY run_date
  QUALIFY run_date < max(run_date) OVER ()
),
daily AS (
  SELECT run_date, date_no, count(*) AS copies,
    struct_pack(traffic_report_id, published_date, issue_reported, location, latitude, longitude,
      address, traffic_report_status, traffic_report_status_date_time) AS record
  FROM daily_snapshots JOIN calendar USING (run_date) GROUP BY ALL
),
numbered AS (
  SELECT *, date_no - row_number() OVER (PARTITION BY record, copies ORDER BY run_date) AS span
  FROM daily
),
spans AS (
  SELECT record, min(run_date) AS first_run_date, max(run_date) AS last_run_date, copies
  FROM numbered GROUP BY record, copies, span
)
SELECT record.*, first_run_date, last_run_date, copies FROM spans
