WITH raw AS (FROM incident_updates WHERE traffic_report_id IS NOT NULL), $refined,
versions AS (
  SELECT DISTINCT traffic_report_id, traffic_report_status_date_time AS changed_at,
    traffic_report_status AS to_status
  FROM refined WHERE changed_at IS NOT NULL
),
changes AS (
  FROM versions
  QUALIFY to_status IS DISTINCT FROM
    lag(to_status) OVER (PARTITION BY traffic_report_id ORDER BY changed_at, to_status)
)
SELECT traffic_report_id, (row_number() OVER w)::INTEGER AS change_no, changed_at,
  lag(to_status) OVER w AS from_status, to_status,
  (epoch_us(changed_at) - epoch_us(lag(changed_at) OVER w)) // 1000000 AS seconds_in_previous
FROM changes WINDOW w AS (PARTITION BY traffic_report_id ORDER BY changed_at, to_status)
