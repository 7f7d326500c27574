WITH located AS (
  SELECT *, floor(latitude * 100)::INTEGER AS cell_y, floor(longitude * 100)::INTEGER AS cell_x,
    count(*) OVER (PARTITION BY cell_y, cell_x, issue_reported) AS same_issue
  FROM warehouse_incidents WHERE $has_position
)
SELECT cell_y, cell_x, count(*) AS incident_count, avg(latitude) AS mean_latitude,
  avg(longitude) AS mean_longitude,
  first(issue_reported ORDER BY same_issue DESC, issue_reported) AS top_issue
FROM located GROUP BY cell_y, cell_x
