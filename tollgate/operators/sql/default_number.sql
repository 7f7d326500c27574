WITH raw AS (FROM incident_reports), $refined
SELECT traffic_report_id, latitude, longitude FROM refined
