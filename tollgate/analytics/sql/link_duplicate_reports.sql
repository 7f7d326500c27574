WITH RECURSIVE located AS (
  SELECT traffic_report_id, latitude, longitude, epoch(published_date)::BIGINT AS t
  FROM warehouse_incidents WHERE $has_position
),
links AS (
  SELECT DISTINCT a.traffic_report_id, b.traffic_report_id AS other
  FROM located a JOIN located b ON b.t >= a.t - 600 AND b.t <= a.t + 600
  WHERE $metres_apart <= 200
),
reached(origin, traffic_report_id) AS (
  SELECT traffic_report_id, traffic_report_id FROM warehouse_incidents
  UNION
  SELECT origin, other FROM reached JOIN links USING (traffic_report_id) WHERE origin < other
)
SELECT traffic_report_id, min(origin) AS event_report_id,
  count(*) OVER (PARTITION BY min(origin)) AS event_size
FROM reached GROUP BY traffic_report_id
