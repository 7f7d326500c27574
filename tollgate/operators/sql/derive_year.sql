WITH raw AS (FROM incident_reports), $refined
SELECT traffic_report_id, published_date, year FROM refined
