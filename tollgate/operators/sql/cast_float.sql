SELECT traffic_report_id, $parsed_coordinates FROM incident_reports
