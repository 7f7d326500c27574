WITH cleared AS (
  SELECT year, issue_reported,
    date_diff('second', published_date, traffic_report_status_date_time) AS seconds
  FROM $warehouse WHERE traffic_report_status = 'Archived'
)
SELECT year, issue_reported, count(*) AS cleared_count, avg(seconds) AS mean_seconds,
  quantile_disc(seconds, 0.5) AS median_seconds, quantile_disc(seconds, 0.9) AS p90_seconds,
  max(seconds) AS max_seconds
FROM cleared WHERE seconds >= 0 GROUP BY year, issue_reported
