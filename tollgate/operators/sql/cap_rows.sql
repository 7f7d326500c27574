SELECT *, count(*) OVER () > 500000 AS truncated
FROM incident_reports ORDER BY ALL ASC NULLS LAST LIMIT 500000
