SELECT traffic_report_id, $parsed_times FROM incident_reports
