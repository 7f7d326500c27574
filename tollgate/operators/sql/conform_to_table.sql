WITH raw AS (FROM incident_reports), $refined, $conformed
SELECT $ten_columns FROM conformed
