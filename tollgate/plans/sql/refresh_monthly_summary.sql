WITH raw AS (FROM incident_updates), $refined, $conformed, $accepted_deliveries,
rows_involved AS (
  SELECT year, month, issue_reported,
    CASE WHEN traffic_report_id IN (SELECT traffic_report_id FROM accepted)
         THEN 'removed' ELSE 'kept' END AS fate
  FROM warehouse_incidents
  UNION ALL
  SELECT year, month, issue_reported, 'added' FROM accepted
)
SELECT year, month, issue_reported,
  count(*) FILTER (fate <> 'added') AS count_before,
  count(*) FILTER (fate = 'removed') AS rows_removed,
  count(*) FILTER (fate = 'added') AS rows_added,
  count(*) FILTER (fate <> 'removed') AS count_after
FROM rows_involved GROUP BY ALL
