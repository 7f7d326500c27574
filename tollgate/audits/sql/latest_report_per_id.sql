WITH raw AS (FROM incident_reports WHERE traffic_report_id IS NOT NULL), $refined
SELECT $ten_columns, count(*) OVER (PARTITION BY traffic_report_id) AS copies
FROM refined
QUALIFY row_number() OVER (
  PARTITION BY traffic_report_id
  ORDER BY traffic_report_status_date_time DESC NULLS LAST, published_date, issue_reported,
    latitude, longitude, address, traffic_report_status) = 1
