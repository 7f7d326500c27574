WITH raw AS (FROM incident_reports), $refined
SELECT traffic_report_id, published_date, month(published_date)::INTEGER AS month_num FROM refined
