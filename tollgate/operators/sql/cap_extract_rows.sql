SELECT unnest(original), count(*) OVER () > 500000 AS truncated
FROM (SELECT original, $parsed_times FROM incident_reports original)
ORDER BY published_date DESC NULLS LAST, original
LIMIT 500000
