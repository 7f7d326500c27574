WITH pairs AS (
  SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_date
  FROM daily_snapshots GROUP BY run_date QUALIFY previous_date IS NOT NULL
),
value_sets AS (
  SELECT run_date AS seen_on, traffic_report_id, field, list_sort(list(DISTINCT [value])) AS items
  FROM daily_snapshots
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (run_date, traffic_report_id))))
  WHERE traffic_report_id IS NOT NULL GROUP BY ALL
)
SELECT run_date, traffic_report_id, previous_date,
  CASE WHEN count(earlier.items) = 0 THEN 'added'
       WHEN count(later.items) = 0 THEN 'removed'
       ELSE 'changed' END AS change_type,
  CASE change_type WHEN 'changed' THEN string_agg(field, ',' ORDER BY field) END AS changed_fields
FROM (FROM pairs JOIN value_sets ON seen_on = run_date) later
FULL JOIN (FROM pairs JOIN value_sets ON seen_on = previous_date) earlier
  USING (run_date, previous_date, traffic_report_id, field)
WHERE later.items IS DISTINCT FROM earlier.items
GROUP BY run_date, traffic_report_id, previous_date
