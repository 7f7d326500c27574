SELECT traffic_report_id, $titled_texts FROM incident_reports
