WITH raw AS (FROM daily_snapshots), $refined
SELECT $ten_columns, run_date AS source_run_date
FROM refined
WHERE traffic_report_id IS NOT NULL
  AND (run_date = (SELECT min(run_date) FROM raw)
       OR published_date > strptime(run_date, '%Y%m%d') - INTERVAL 1 DAY)
QUALIFY run_date = max(run_date) OVER (PARTITION BY traffic_report_id)
