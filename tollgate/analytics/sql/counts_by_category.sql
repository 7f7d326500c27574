SELECT issue_reported, traffic_report_status, count(*) AS incident_count,
  count(*) / sum(count(*)) OVER (PARTITION BY issue_reported) AS share_of_issue,
  count(*) / sum(count(*)) OVER () AS share_of_all
FROM warehouse_incidents GROUP BY issue_reported, traffic_report_status
