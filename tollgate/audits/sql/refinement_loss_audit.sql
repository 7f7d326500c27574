WITH raw AS (SELECT original, * FROM incident_reports original), $refined,
compared AS (
  SELECT original IS NOT NULL AS is_row, unnest([
    {name: 'published_date', kind: 'time', was: original.published_date,
     became: published_date::VARCHAR},
    {name: 'traffic_report_status_date_time', kind: 'time',
     was: original.traffic_report_status_date_time,
     became: traffic_report_status_date_time::VARCHAR},
    {name: 'latitude', kind: 'number', was: original.latitude, became: latitude::VARCHAR},
    {name: 'longitude', kind: 'number', was: original.longitude, became: longitude::VARCHAR},
    {name: 'issue_reported', kind: 'text', was: original.issue_reported, became: issue_reported},
    {name: 'address', kind: 'text', was: original.address, became: address},
    {name: 'traffic_report_status', kind: 'text', was: original.traffic_report_status,
     became: traffic_report_status}], recursive := true)
  FROM (SELECT 1) LEFT JOIN typed ON true
)
SELECT name AS column_name,
  count(*) FILTER (is_row AND was IS NULL) AS missing,
  count(*) FILTER (was IS NOT NULL AND became IS NULL) AS unreadable,
  count(*) FILTER (is_row AND became IS NULL
    AND (kind = 'number' OR name = 'traffic_report_status')) AS defaulted,
  count(*) FILTER (is_row AND became IS NULL) - defaulted AS left_null,
  count(*) FILTER (kind = 'text' AND was <> became) AS recased
FROM compared GROUP BY name
