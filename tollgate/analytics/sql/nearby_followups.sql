WITH located AS (
  SELECT traffic_report_id, latitude, longitude, epoch(published_date)::BIGINT AS t
  FROM warehouse_incidents WHERE $has_position
),
pairs AS (
  SELECT a.traffic_report_id, b.traffic_report_id AS follower, b.t - a.t AS gap,
    $metres_apart AS metres
  FROM located a JOIN located b ON b.t > a.t AND b.t <= a.t + 1800
)
SELECT traffic_report_id, count(DISTINCT follower) AS followups, min(gap) AS first_gap_seconds,
  min(metres) AS nearest_metres
FROM pairs WHERE metres <= 500 AND follower <> traffic_report_id GROUP BY traffic_report_id
