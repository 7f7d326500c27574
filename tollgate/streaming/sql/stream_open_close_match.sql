WITH raw AS (FROM incident_updates WHERE traffic_report_id IS NOT NULL), $refined,
openings AS (
  SELECT traffic_report_id, min(traffic_report_status_date_time) AS opened_at
  FROM refined WHERE traffic_report_status = 'Active'
  GROUP BY traffic_report_id HAVING opened_at IS NOT NULL
)
SELECT o.traffic_report_id, opened_at, min(traffic_report_status_date_time) AS closed_at,
  closed_at IS NULL AS overdue
FROM openings o
LEFT JOIN refined c
  ON c.traffic_report_id = o.traffic_report_id AND traffic_report_status = 'Archived'
  AND traffic_report_status_date_time BETWEEN opened_at AND opened_at + INTERVAL 4 HOUR
GROUP BY o.traffic_report_id, opened_at
