WITH latest AS (
  SELECT *, (epoch(max(published_date) OVER ()) - epoch(published_date)) / 86400 AS days
  FROM $warehouse
  QUALIFY row_number() OVER (
    PARTITION BY traffic_report_id
    ORDER BY traffic_report_status_date_time DESC, traffic_report_status DESC, issue_reported,
      published_date) = 1
)
SELECT issue_reported, count(*) AS open_ids, count(*) FILTER (days < 1) AS under_day,
  count(*) FILTER (days >= 1 AND days < 7) AS under_week,
  count(*) FILTER (days >= 7 AND days < 30) AS under_month, count(*) FILTER (days >= 30) AS older,
  min(published_date) AS oldest_published
FROM latest WHERE traffic_report_status = 'Active' GROUP BY issue_reported
