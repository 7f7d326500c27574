WITH raw AS (FROM daily_snapshots), $refined
SELECT traffic_report_id, min(run_date) AS first_run_date, min(published_date) AS published_date,
  (strptime(min(run_date), '%Y%m%d')::DATE - min(published_date)::DATE)::INTEGER AS days_late
FROM refined r WHERE traffic_report_id IS NOT NULL
GROUP BY traffic_report_id
HAVING min(run_date) > (SELECT min(run_date) FROM raw)
  AND count(*) FILTER (r.published_date > strptime(run_date, '%Y%m%d') - INTERVAL 1 DAY) = 0
