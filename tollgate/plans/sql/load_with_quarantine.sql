WITH raw AS (FROM incident_reports), $refined, $conformed
SELECT $ten_columns,
  CASE null_columns WHEN '' THEN 'table' ELSE 'quarantine' END AS destination, null_columns
FROM conformed
