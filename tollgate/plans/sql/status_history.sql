WITH raw AS (FROM daily_snapshots), $refined,
calendar AS (
  SELECT run_date, lead(run_date) OVER (ORDER BY run_date) AS next_date FROM raw GROUP BY run_date
),
daily AS (
  SELECT traffic_report_id, run_date, next_date, traffic_report_status
  FROM refined JOIN calendar USING (run_date)
  WHERE traffic_report_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY traffic_report_id, run_date
    ORDER BY traffic_report_status_date_time DESC NULLS LAST, traffic_report_status DESC) = 1
),
marked AS (
  SELECT *,
    (lag(next_date) OVER w = run_date AND lag(traffic_report_status) OVER w = traffic_report_status)
      IS NOT TRUE AS begins
  FROM daily WINDOW w AS (PARTITION BY traffic_report_id ORDER BY run_date)
),
numbered AS (
  SELECT *,
    (sum(begins::INTEGER) OVER (PARTITION BY traffic_report_id ORDER BY run_date))::INTEGER
      AS version_no
  FROM marked
)
SELECT traffic_report_id, version_no, traffic_report_status, min(run_date) AS valid_from,
  arg_max_null(next_date, run_date) AS valid_to, valid_to IS NULL AS is_current
FROM numbered GROUP BY traffic_report_id, version_no, traffic_report_status
