SELECT year, month, issue_reported, traffic_report_status, count(*) AS incident_count,
  count(DISTINCT traffic_report_id) AS distinct_ids, count(DISTINCT address) AS distinct_addresses
FROM warehouse_incidents
GROUP BY ROLLUP (year, month), CUBE (issue_reported, traffic_report_status)
HAVING count(*) > 0
