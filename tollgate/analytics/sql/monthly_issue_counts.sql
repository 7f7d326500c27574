WITH raw AS (FROM incident_reports), $refined
SELECT year, month, issue_reported, count(*) AS incident_count FROM refined GROUP BY ALL
