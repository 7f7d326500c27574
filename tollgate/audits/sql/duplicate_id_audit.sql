WITH repeated AS (
  SELECT traffic_report_id, count(*) AS row_count, count(DISTINCT r) AS version_count
  FROM incident_reports r WHERE traffic_report_id IS NOT NULL
  GROUP BY traffic_report_id HAVING count(*) > 1
),
differing AS (
  SELECT traffic_report_id, field
  FROM incident_reports
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (traffic_report_id))))
  GROUP BY ALL HAVING count(DISTINCT [value]) > 1
)
SELECT traffic_report_id, row_count, version_count,
  coalesce(string_agg(field, ',' ORDER BY field), '') AS differing_fields
FROM repeated LEFT JOIN differing USING (traffic_report_id) GROUP BY ALL
