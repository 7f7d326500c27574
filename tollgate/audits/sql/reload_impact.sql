WITH raw AS (FROM incident_reports), $refined,
sides AS (
  SELECT published_date, 'table' AS side FROM $warehouse
  UNION ALL
  SELECT published_date, 'extract' FROM refined
)
SELECT year(published_date)::INTEGER AS year, month(published_date)::INTEGER AS month_num,
  count(*) FILTER (side = 'table') AS table_rows,
  count(*) FILTER (side = 'extract') AS extract_rows,
  extract_rows - table_rows AS row_change,
  CASE WHEN extract_rows = 0 THEN 'lost' WHEN table_rows = 0 THEN 'new'
       WHEN row_change < 0 THEN 'shrinks' WHEN row_change > 0 THEN 'grows'
       ELSE 'same' END AS verdict
FROM sides GROUP BY 1, 2
