WITH $responses
SELECT run_date, $record_fields
FROM (SELECT run_date, unnest(records) AS record FROM responses WHERE age = 1)
WHERE run_date NOT IN (SELECT run_date FROM responses WHERE age = 1 AND records IS NULL)
