SELECT unnest(original)
FROM (SELECT original, $parsed_times FROM incident_reports original)
WHERE published_date > TIMESTAMP '2024-01-01'
