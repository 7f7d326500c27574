WITH raw AS (FROM incident_updates WHERE traffic_report_id IS NOT NULL), $refined
SELECT $ten_columns, delivery_id, count(*) OVER (PARTITION BY traffic_report_id) AS deliveries
FROM refined
QUALIFY row_number() OVER (
  PARTITION BY traffic_report_id
  ORDER BY traffic_report_status_date_time DESC NULLS LAST, received_at DESC, delivery_id DESC) = 1
