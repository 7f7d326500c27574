WITH raw AS (FROM incident_reports), $refined
SELECT $ten_columns FROM refined
