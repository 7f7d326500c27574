WITH raw AS (FROM incident_updates WHERE traffic_report_id IS NOT NULL), $refined,
windows AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, published_date) - to_minutes(15 * back) AS window_start,
    issue_reported, count(DISTINCT traffic_report_id) AS incidents,
    (sum(incidents) OVER (PARTITION BY window_start))::BIGINT AS window_total
  FROM refined, range(4) quarters(back)
  WHERE published_date IS NOT NULL AND issue_reported IS NOT NULL
  GROUP BY window_start, issue_reported
),
compared AS (
  SELECT windows.*, coalesce(n, 0) AS usual_rows,
    (SELECT greatest(count(*), 1) FROM warehouse_incidents) AS all_rows
  FROM windows
  LEFT JOIN (SELECT issue_reported, count(*) AS n FROM warehouse_incidents GROUP BY ALL)
    USING (issue_reported)
)
SELECT window_start, issue_reported, incidents, window_total, usual_rows / all_rows AS usual_share
FROM compared WHERE incidents >= 2 AND incidents * all_rows >= 2 * usual_rows * window_total
