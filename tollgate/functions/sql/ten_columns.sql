traffic_report_id, published_date, issue_reported, latitude, longitude, address,
traffic_report_status, traffic_report_status_date_time, year, month
