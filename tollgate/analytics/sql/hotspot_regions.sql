WITH RECURSIVE dense AS (
  SELECT floor(latitude * 200)::INTEGER AS cell_y, floor(longitude * 200)::INTEGER AS cell_x,
    count(*) AS incident_count
  FROM warehouse_incidents WHERE $has_position GROUP BY cell_y, cell_x
  QUALIFY incident_count >= avg(incident_count) OVER ()
),
touching AS (
  SELECT [a.cell_y, a.cell_x] AS cell, [b.cell_y, b.cell_x] AS other
  FROM dense a JOIN dense b ON abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1
),
reached(origin, cell) AS (
  SELECT cell, cell FROM touching GROUP BY cell HAVING cell = min(other)
  UNION
  SELECT origin, other FROM reached JOIN touching USING (cell)
)
SELECT dense.*, region[1] AS region_y, region[2] AS region_x,
  count(*) OVER (PARTITION BY region) AS region_cells,
  (sum(incident_count) OVER (PARTITION BY region))::BIGINT AS region_incidents
FROM dense
JOIN (SELECT cell, min(origin) AS region FROM reached GROUP BY cell) ON cell = [cell_y, cell_x]
