WITH raw AS (FROM incident_updates WHERE traffic_report_id IS NOT NULL), $refined
SELECT date_trunc('hour', published_date) AS hour_start, issue_reported, count(*) AS deliveries,
  count(DISTINCT traffic_report_id) AS incidents
FROM refined WHERE received_at::TIMESTAMP <= published_date + INTERVAL 24 HOUR GROUP BY ALL
