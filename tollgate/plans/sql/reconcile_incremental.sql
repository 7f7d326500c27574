WITH raw AS (FROM daily_snapshots), $refined,
stored AS (
  SELECT $ten_columns FROM refined
  WHERE traffic_report_id IS NOT NULL
    AND (run_date = (SELECT min(run_date) FROM raw)
         OR published_date > strptime(run_date, '%Y%m%d') - INTERVAL 1 DAY)
  QUALIFY run_date = max(run_date) OVER (PARTITION BY traffic_report_id)
),
expected AS (
  SELECT $ten_columns FROM refined
  WHERE traffic_report_id IS NOT NULL AND run_date = (SELECT max(run_date) FROM raw)
),
differing AS (
  SELECT DISTINCT traffic_report_id AS id
  FROM ((FROM stored EXCEPT ALL FROM expected) UNION ALL (FROM expected EXCEPT ALL FROM stored))
),
counted AS (
  SELECT id AS traffic_report_id,
    (SELECT count(*) FROM stored s WHERE s.traffic_report_id = id) AS stored_rows,
    (SELECT count(*) FROM expected e WHERE e.traffic_report_id = id) AS expected_rows
  FROM differing
)
SELECT *,
  CASE WHEN stored_rows = 0 THEN 'missing' WHEN expected_rows = 0 THEN 'extra' ELSE 'different' END
    AS verdict
FROM counted
