WITH $line_records,
declared AS (SELECT column_name AS field_name FROM (DESCRIBE incident_reports)),
kinds AS (
  SELECT run_date, field_name,
    CASE json_type(record, '/' || replace(replace(field_name, '~', '~0'), '/', '~1'))
      WHEN 'BIGINT' THEN 'long' WHEN 'UBIGINT' THEN 'long' WHEN 'DOUBLE' THEN 'double'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
      WHEN 'VARCHAR' THEN 'string' END AS kind
  FROM (SELECT run_date, record, unnest(json_keys(record)) AS field_name FROM line_records)
  UNION ALL
  SELECT run_date, field_name, NULL FROM (SELECT DISTINCT run_date FROM raw_lines), declared
),
inferred AS (
  SELECT run_date, field_name, count(kind) AS value_count,
    CASE WHEN count(DISTINCT kind) <= 1 THEN min(kind)
         WHEN bool_and(kind IN ('long', 'double')) THEN 'double'
         ELSE 'string' END AS inferred_type
  FROM kinds GROUP BY run_date, field_name
)
SELECT *,
  CASE WHEN field_name NOT IN (FROM declared) THEN 'unexpected'
       WHEN value_count = 0 THEN 'missing'
       WHEN inferred_type <> 'string' THEN 'retyped'
       ELSE 'none' END AS drift
FROM inferred WHERE value_count > 0 OR field_name IN (FROM declared)
