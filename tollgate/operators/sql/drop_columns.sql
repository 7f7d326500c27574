SELECT * EXCLUDE (location) FROM incident_reports
