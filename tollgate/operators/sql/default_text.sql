SELECT traffic_report_id, coalesce(traffic_report_status, 'Undefine') AS traffic_report_status
FROM incident_reports
