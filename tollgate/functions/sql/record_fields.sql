-- Select-list items: the nine raw fields of the JSON object in record.
record ->> 'traffic_report_id' AS traffic_report_id,
record ->> 'published_date' AS published_date,
record ->> 'issue_reported' AS issue_reported,
record ->> 'location' AS location,
record ->> 'latitude' AS latitude,
record ->> 'longitude' AS longitude,
record ->> 'address' AS address,
record ->> 'traffic_report_status' AS traffic_report_status,
record ->> 'traffic_report_status_date_time' AS traffic_report_status_date_time
